WITH latest_fc AS (
  SELECT unique_id, ds, forecast_origin_ts, y_pred, horizon_index, model_alias FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds, forecast_origin_ts
                                 ORDER BY written_at DESC, id DESC) AS rn FROM forecast_store
  ) WHERE rn = 1
)
SELECT * FROM latest_fc
