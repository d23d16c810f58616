WITH hol AS (SELECT DISTINCT holiday_date AS date FROM bank_holidays WHERE holiday_date IS NOT NULL),
o AS (SELECT max(ds) AS origin FROM panel_history),
fut AS (
  SELECT time AS ds, avg(temperature) AS temperature FROM weather_hourly, o
  WHERE time > o.origin AND time <= o.origin + INTERVAL 24 HOUR GROUP BY time
),
fc AS (
  SELECT f.ds, CASE WHEN h.date IS NULL THEN 0 ELSE 1 END AS is_holiday, f.temperature
  FROM fut f LEFT JOIN hol h ON h.date = (DATE '1970-01-01' + CAST(floor(epoch_us(f.ds) / 86400000000) AS INTEGER))
)
SELECT i.unique_id, fc.ds, fc.is_holiday, fc.temperature FROM (SELECT DISTINCT unique_id FROM panel_history) i, fc
