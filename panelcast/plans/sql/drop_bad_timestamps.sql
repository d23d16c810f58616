SELECT meter_id, count(ts) AS n_kept, count(*) - count(ts) AS n_dropped
FROM meter_readings GROUP BY meter_id
