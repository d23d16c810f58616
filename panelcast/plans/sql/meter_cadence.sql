WITH clean AS (
  SELECT trim(meter_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS meter_id, ts,
         TRY_CAST(e AS DOUBLE) AS value, load_seq
  FROM (SELECT *, trim(energy_raw, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS e FROM meter_readings)
  WHERE ts IS NOT NULL
    AND regexp_full_match(e, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(e AS DOUBLE))
),
dedup AS (SELECT DISTINCT meter_id, ts FROM clean)
SELECT meter_id, count(*) AS n_readings,
       count(DISTINCT DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER)) AS n_days,
       count(*) / count(DISTINCT DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER)) AS readings_per_day,
       count(*) FILTER (WHERE epoch_us(ts) % 1800000000 <> 0) / count(*) AS off_grid_share
FROM dedup GROUP BY meter_id
