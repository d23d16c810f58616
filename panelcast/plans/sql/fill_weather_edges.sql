WITH w AS (
  SELECT epoch_us(time) AS us, avg(temperature) AS temperature, avg(humidity) AS humidity,
         avg(visibility) AS visibility, avg(pressure) AS pressure FROM weather_hourly GROUP BY ALL
),
sp AS (SELECT unnest(range(min(us), max(us) + 1, 3600000000)) AS us FROM w),
j AS (SELECT sp.us, w.temperature, w.humidity, w.visibility, w.pressure FROM sp LEFT JOIN w ON w.us = sp.us)
SELECT to_timestamp((us) / 1000000) AS time, coalesce(last_value(temperature IGNORE NULLS) OVER (ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(temperature IGNORE NULLS) OVER (ORDER BY us ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temperature, coalesce(last_value(humidity IGNORE NULLS) OVER (ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(humidity IGNORE NULLS) OVER (ORDER BY us ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS humidity, coalesce(last_value(visibility IGNORE NULLS) OVER (ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(visibility IGNORE NULLS) OVER (ORDER BY us ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS visibility, coalesce(last_value(pressure IGNORE NULLS) OVER (ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(pressure IGNORE NULLS) OVER (ORDER BY us ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS pressure
FROM j
