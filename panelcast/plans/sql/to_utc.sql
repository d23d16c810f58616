SELECT meter_id, ts, (DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER)) AS utc_date,
       CAST(floor(epoch_us(ts) / 3600000000) % 24 AS INTEGER) AS utc_hour
FROM meter_readings WHERE ts IS NOT NULL
