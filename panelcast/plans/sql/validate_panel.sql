WITH keys AS (SELECT DISTINCT unique_id, ds FROM panel_history WHERE unique_id IS NOT NULL AND ds IS NOT NULL),
diffs AS (
  SELECT unique_id, (epoch_us(ds) - epoch_us(lag(ds) OVER (PARTITION BY unique_id ORDER BY ds))) / 3600000000.0 AS d
  FROM keys
),
per AS (SELECT unique_id, max(d) AS md FROM diffs GROUP BY unique_id),
g AS (
  SELECT count(*) FILTER (WHERE d > 65 / 60.0) AS n_gaps, coalesce(max(d) FILTER (WHERE d > 65 / 60.0), 0.0) AS max_gap_hours
  FROM diffs
),
base AS (
  SELECT count(*) AS n_rows, count(DISTINCT unique_id) AS n_series,
         count(*) FILTER (WHERE unique_id IS NULL OR ds IS NULL OR y IS NULL) AS n_null FROM panel_history
)
SELECT b.n_rows, b.n_series, b.n_null,
       (SELECT count(*) FROM (SELECT unique_id, ds FROM panel_history GROUP BY ALL HAVING count(*) > 1)) AS n_dup_keys,
       g.n_gaps, g.max_gap_hours,
       (SELECT count(*) FROM per WHERE md > 24) AS n_long_gap_series,
       b.n_rows > 0 AND b.n_null = 0 AND (SELECT count(*) FROM per WHERE md > 24) = 0 AS passed
FROM base b, g
