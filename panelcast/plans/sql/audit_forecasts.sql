WITH latest_fc AS (
  SELECT unique_id, ds, forecast_origin_ts, y_pred, horizon_index, model_alias FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds, forecast_origin_ts
                                 ORDER BY written_at DESC, id DESC) AS rn FROM forecast_store
  ) WHERE rn = 1
)
, judged AS (
  SELECT forecast_origin_ts, y_pred,
         unique_id IN (SELECT unique_id FROM panel_history) AND horizon_index BETWEEN 1 AND 24
         AND ds = forecast_origin_ts + to_hours(horizon_index) AS placed
  FROM latest_fc
), expected AS (SELECT 24 * count(DISTINCT unique_id) AS n_expected FROM panel_history)
SELECT forecast_origin_ts, n_expected,
       count(*) FILTER (placed AND y_pred IS NOT NULL) AS n_ok,
       count(*) FILTER (placed AND y_pred IS NULL) AS n_null,
       n_expected - count(*) FILTER (placed) AS n_missing,
       count(*) FILTER (NOT placed) AS n_misplaced,
       count(*) FILTER (placed AND y_pred IS NOT NULL) = n_expected AND count(*) FILTER (NOT placed) = 0 AS complete
FROM judged, expected GROUP BY forecast_origin_ts, n_expected
