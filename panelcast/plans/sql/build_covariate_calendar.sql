WITH hol AS (SELECT DISTINCT holiday_date AS date FROM bank_holidays WHERE holiday_date IS NOT NULL),
w AS (SELECT epoch_us(time) AS us, avg(temperature) AS temperature, avg(humidity) AS humidity FROM weather_hourly GROUP BY ALL),
sp AS (SELECT unnest(range(min(epoch_us(ds)), max(epoch_us(ds)) + 7 * 86400000000 + 1, 3600000000)) AS us FROM panel_history),
j AS (SELECT sp.us, w.temperature, w.humidity FROM sp LEFT JOIN w ON w.us = sp.us)
SELECT to_timestamp((us) / 1000000) AS ds,
  CASE WHEN (DATE '1970-01-01' + CAST(floor(us / 86400000000) AS INTEGER)) IN (SELECT date FROM hol) THEN 1 ELSE 0 END AS is_holiday,
  coalesce(last_value(temperature IGNORE NULLS) OVER (ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(temperature IGNORE NULLS) OVER (ORDER BY us ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temperature, coalesce(last_value(humidity IGNORE NULLS) OVER (ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(humidity IGNORE NULLS) OVER (ORDER BY us ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS humidity
FROM j
