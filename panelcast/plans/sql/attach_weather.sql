WITH stored AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY id DESC) AS rn FROM panel_history
  ) WHERE rn = 1
),
wx AS (SELECT time, avg(temperature) AS temperature, avg(humidity) AS humidity FROM weather_hourly GROUP BY time),
j AS (SELECT s.unique_id, s.ds, s.y, w.temperature AS t, w.humidity AS hm FROM stored s LEFT JOIN wx w ON w.time = s.ds)
SELECT unique_id, ds, y,
  coalesce(last_value(t IGNORE NULLS) OVER (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(t IGNORE NULLS) OVER (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temperature,
  coalesce(last_value(hm IGNORE NULLS) OVER (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(hm IGNORE NULLS) OVER (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS humidity
FROM j
