WITH stored AS (
  SELECT unique_id, ds, arg_max(y, id) AS y FROM panel_history GROUP BY unique_id, ds
),
latest_fc AS (
  SELECT * FROM forecast_store
  QUALIFY row_number() OVER (PARTITION BY unique_id, ds, forecast_origin_ts ORDER BY written_at DESC, id DESC) = 1
),
newest AS (
  SELECT * FROM latest_fc WHERE forecast_origin_ts = (SELECT max(forecast_origin_ts) FROM forecast_store)
),
past AS (
  SELECT f.unique_id, f.model_alias, f.horizon_index, abs(f.y_pred - s.y) AS err
  FROM latest_fc f JOIN stored s USING (unique_id, ds)
  WHERE f.ds <= (SELECT max(forecast_origin_ts) FROM forecast_store) AND f.y_pred - s.y IS NOT NULL
),
spread AS (
  SELECT unique_id, model_alias, horizon_index, err,
         count(*) OVER (PARTITION BY unique_id, model_alias, horizon_index) AS n,
         count(*) OVER (PARTITION BY unique_id, model_alias, horizon_index ORDER BY err) AS n_within
  FROM past
),
margins AS (
  SELECT unique_id, model_alias, horizon_index, max(n) AS n, min(err) FILTER (WHERE 10 * n_within >= 9 * n) AS margin
  FROM spread GROUP BY ALL
)
SELECT f.unique_id, f.ds, f.horizon_index, f.model_alias, f.y_pred, coalesce(m.n, 0) AS n_past,
       f.y_pred - m.margin AS lower, f.y_pred + m.margin AS upper
FROM newest f LEFT JOIN margins m
  ON m.unique_id = f.unique_id AND m.model_alias IS NOT DISTINCT FROM f.model_alias AND m.horizon_index = f.horizon_index
