SELECT 'time' AS column_name, count(*) - count(time) AS n_null, count(*) AS n_rows FROM weather_hourly
UNION ALL
SELECT 'temperature' AS column_name, count(*) - count(temperature) AS n_null, count(*) AS n_rows FROM weather_hourly
UNION ALL
SELECT 'apparent_temperature' AS column_name, count(*) - count(apparent_temperature) AS n_null, count(*) AS n_rows FROM weather_hourly
UNION ALL
SELECT 'humidity' AS column_name, count(*) - count(humidity) AS n_null, count(*) AS n_rows FROM weather_hourly
UNION ALL
SELECT 'visibility' AS column_name, count(*) - count(visibility) AS n_null, count(*) AS n_rows FROM weather_hourly
UNION ALL
SELECT 'wind_bearing' AS column_name, count(*) - count(wind_bearing) AS n_null, count(*) AS n_rows FROM weather_hourly
UNION ALL
SELECT 'pressure' AS column_name, count(*) - count(pressure) AS n_null, count(*) AS n_rows FROM weather_hourly
UNION ALL
SELECT 'summary' AS column_name, count(*) - count(summary) AS n_null, count(*) AS n_rows FROM weather_hourly
UNION ALL
SELECT 'precip_type' AS column_name, count(*) - count(precip_type) AS n_null, count(*) AS n_rows FROM weather_hourly
