WITH stored AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY id DESC) AS rn FROM panel_history
  ) WHERE rn = 1
),
diffed AS (
  SELECT unique_id, ds, y, is_holiday, temperature,
         y - lag(y, 24) OVER (PARTITION BY unique_id ORDER BY ds) AS z FROM stored
)
SELECT unique_id, ds, y, z FROM diffed
