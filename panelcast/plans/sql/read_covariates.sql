SELECT time AS ds, temperature, apparent_temperature, humidity, visibility, wind_bearing, pressure FROM weather_hourly
