WITH clean AS (
  SELECT trim(meter_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS meter_id, ts,
         TRY_CAST(e AS DOUBLE) AS value, load_seq, file_name
  FROM (SELECT *, trim(energy_raw, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS e FROM meter_readings)
  WHERE ts IS NOT NULL
    AND regexp_full_match(e, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(e AS DOUBLE))
),
dedup AS (
  SELECT meter_id, ts, value, load_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY load_seq DESC) AS rn FROM clean
  ) WHERE rn = 1
),
ongrid AS (SELECT meter_id, epoch_us(ts) AS us, value FROM dedup WHERE epoch_us(ts) % 1800000000 = 0),
spans AS (SELECT meter_id, min(us) AS lo, max(us) AS hi FROM ongrid GROUP BY meter_id),
slots AS (SELECT meter_id, unnest(range(lo, hi + 1, 1800000000)) AS us FROM spans),
grid AS (
  SELECT s.meter_id, s.us, o.value FROM slots s LEFT JOIN ongrid o ON o.meter_id = s.meter_id AND o.us = s.us
)
SELECT meter_id, to_timestamp((us) / 1000000) AS ts FROM grid WHERE value IS NULL
