WITH clean AS (
  SELECT trim(meter_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS meter_id, ts,
         TRY_CAST(e AS DOUBLE) AS value, load_seq, file_name
  FROM (SELECT *, trim(energy_raw, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS e FROM meter_readings)
  WHERE ts IS NOT NULL
    AND regexp_full_match(e, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(e AS DOUBLE))
),
raw AS (
  SELECT trim(meter_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS meter_id, energy_raw, ts, file_name, load_seq
  FROM meter_readings
),
bad AS (
  SELECT r.meter_id, count(*) AS n_rows,
         count(*) FILTER (WHERE r.ts IS NULL OR NOT coalesce(
            regexp_full_match(trim(r.energy_raw, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
                              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(trim(r.energy_raw, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)), false)) AS n_bad
  FROM raw r GROUP BY r.meter_id
)
SELECT meter_id, n_rows, n_bad, n_bad > 0 AS dropped FROM bad
