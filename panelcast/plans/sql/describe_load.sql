WITH stored AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY id DESC) AS rn FROM panel_history
  ) WHERE rn = 1
)
SELECT count(y) AS count, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min,
       quantile_cont(y, 0.25) AS p25, quantile_cont(y, 0.5) AS p50, quantile_cont(y, 0.75) AS p75, max(y) AS max
FROM stored
