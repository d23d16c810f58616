WITH stored AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY id DESC) AS rn FROM panel_history
  ) WHERE rn = 1
),
diffs AS (
  SELECT unique_id, (epoch_us(ds) - epoch_us(lag(ds) OVER (PARTITION BY unique_id ORDER BY ds))) / 3600000000.0 AS d
  FROM stored
)
SELECT unique_id, count(*) FILTER (WHERE d > 65 / 60.0) AS n_gaps, max(d) AS max_gap_hours, max(d) > 24 AS fails
FROM diffs WHERE d IS NOT NULL GROUP BY unique_id
