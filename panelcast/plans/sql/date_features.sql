WITH stored AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY id DESC) AS rn FROM panel_history
  ) WHERE rn = 1
),
diffed AS (
  SELECT unique_id, ds, y, is_holiday, temperature,
         y - lag(y, 24) OVER (PARTITION BY unique_id ORDER BY ds) AS z FROM stored
),
feats AS (
  SELECT unique_id, ds, y, z,
    lag(z, 1) OVER w AS lag1, lag(z, 24) OVER w AS lag24, lag(z, 168) OVER w AS lag168,
    avg(z) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expanding_mean_lag1,
    CASE WHEN count(z) OVER (w ROWS BETWEEN 71 PRECEDING AND 24 PRECEDING) = 48
         THEN avg(z) OVER (w ROWS BETWEEN 71 PRECEDING AND 24 PRECEDING) END AS rolling_mean_lag24_window48,
    CAST(floor(epoch_us(ds) / 3600000000) % 24 AS INTEGER) AS hour,
    CAST((floor(epoch_us(ds) / 86400000000) + 3) % 7 AS INTEGER) AS dayofweek,
    is_holiday, temperature
  FROM diffed WINDOW w AS (PARTITION BY unique_id ORDER BY ds)
)
SELECT unique_id, ds, hour, dayofweek FROM feats
