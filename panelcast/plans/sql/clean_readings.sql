WITH clean AS (
  SELECT trim(meter_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS meter_id, ts,
         TRY_CAST(e AS DOUBLE) AS value, load_seq, file_name
  FROM (SELECT *, trim(energy_raw, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS e FROM meter_readings)
  WHERE ts IS NOT NULL
    AND regexp_full_match(e, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(e AS DOUBLE))
)
SELECT meter_id, ts, value, load_seq FROM clean
