WITH merged AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity, source FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY side DESC, seq DESC) AS rn FROM (
      SELECT unique_id, ds, y, is_holiday, temperature, humidity, 'history' AS source, 0 AS side, id AS seq
      FROM panel_history
      UNION ALL
      SELECT unique_id, ds, y, is_holiday, temperature, humidity, 'arrival', 1, arrival_id
      FROM panel_arrivals WHERE y IS NOT NULL
    )
  ) WHERE rn = 1
),
latest_fc AS (
  SELECT unique_id, ds, forecast_origin_ts, y_pred, horizon_index, model_alias FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds, forecast_origin_ts
                                 ORDER BY written_at DESC, id DESC) AS rn FROM forecast_store
  ) WHERE rn = 1
),
aligned AS (
  SELECT f.unique_id, f.ds, f.forecast_origin_ts, f.horizon_index, f.model_alias,
         m.y, f.y_pred, f.y_pred - m.y AS error
  FROM latest_fc f JOIN merged m ON m.unique_id = f.unique_id AND m.ds = f.ds
  WHERE f.y_pred IS NOT NULL
)
SELECT model_alias, horizon_index, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM aligned GROUP BY ALL
