WITH stored AS (
  SELECT unique_id, ds, y FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY id DESC) AS rn FROM panel_history
  ) WHERE rn = 1
),
hol AS (SELECT DISTINCT holiday_date AS date FROM bank_holidays WHERE holiday_date IS NOT NULL),
f AS (
  SELECT s.unique_id, s.y, h.date IS NOT NULL AS is_hol
  FROM stored s LEFT JOIN hol h ON h.date = (DATE '1970-01-01' + CAST(floor(epoch_us(s.ds) / 86400000000) AS INTEGER))
),
g AS (
  SELECT unique_id, avg(y) FILTER (WHERE is_hol) AS holiday_mean, avg(y) FILTER (WHERE NOT is_hol) AS other_mean,
         count(*) FILTER (WHERE is_hol) AS n_holiday_hours, count(*) FILTER (WHERE NOT is_hol) AS n_other_hours
  FROM f GROUP BY unique_id
)
SELECT *, CASE WHEN other_mean = 0 THEN NULL ELSE holiday_mean / other_mean END AS ratio FROM g
