WITH stored AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY id DESC) AS rn FROM panel_history
  ) WHERE rn = 1
)
SELECT unique_id, ds, y, CASE WHEN ds > (SELECT max(ds) FROM stored) - INTERVAL 24 HOUR THEN 'test' ELSE 'train' END AS split
FROM stored
