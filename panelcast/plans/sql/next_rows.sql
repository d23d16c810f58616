WITH w AS (SELECT time, avg(temperature) AS temperature FROM weather_hourly GROUP BY time),
n AS (SELECT time, temperature FROM w WHERE time > (SELECT max(ds) FROM panel_history) ORDER BY time LIMIT 24)
SELECT time, temperature, CAST(row_number() OVER (ORDER BY time) AS INTEGER) AS rank FROM n
