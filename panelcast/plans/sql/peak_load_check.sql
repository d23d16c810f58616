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
, whole AS (
  SELECT forecast_origin_ts, unique_id FROM aligned WHERE horizon_index BETWEEN 1 AND 24
  GROUP BY ALL HAVING count(DISTINCT horizon_index) = 24
),
totals AS (
  SELECT forecast_origin_ts, ds, sum(y) AS y, sum(y_pred) AS y_pred
  FROM aligned SEMI JOIN whole USING (forecast_origin_ts, unique_id) GROUP BY ALL
),
actual AS (
  SELECT * FROM totals QUALIFY row_number() OVER (PARTITION BY forecast_origin_ts ORDER BY y DESC NULLS LAST, ds) = 1
),
foreseen AS (
  SELECT * FROM totals QUALIFY row_number() OVER (PARTITION BY forecast_origin_ts ORDER BY y_pred DESC NULLS LAST, ds) = 1
)
SELECT a.forecast_origin_ts, (SELECT count(*) FROM whole w WHERE w.forecast_origin_ts = a.forecast_origin_ts) AS n_series,
       a.ds AS peak_ds, a.y AS peak_load, f.ds AS forecast_peak_ds, f.y_pred AS forecast_peak_load,
       CAST(date_diff('hour', a.ds, f.ds) AS INTEGER) AS hours_off
FROM actual a JOIN foreseen f USING (forecast_origin_ts)
