WITH stored AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY id DESC) AS rn FROM panel_history
  ) WHERE rn = 1
),
hol AS (SELECT DISTINCT holiday_date AS date FROM bank_holidays WHERE holiday_date IS NOT NULL)
SELECT s.unique_id, s.ds, s.y, CASE WHEN h.date IS NULL THEN 0 ELSE 1 END AS is_holiday
FROM stored s LEFT JOIN hol h ON h.date = (DATE '1970-01-01' + CAST(floor(epoch_us(s.ds) / 86400000000) AS INTEGER))
