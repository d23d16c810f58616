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
presence AS (
  SELECT meter_id, DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS day,
         count(*) AS n_readings
  FROM dedup GROUP BY ALL
),
starts AS (
  SELECT meter_id, day AS start FROM (
    SELECT meter_id, day, lead(day, 6) OVER (PARTITION BY meter_id ORDER BY day) AS ahead FROM presence
  ) WHERE ahead - day = 6
),
best AS (SELECT start FROM starts GROUP BY start ORDER BY count(*) DESC, start LIMIT 1),
cohort AS (
  SELECT s.meter_id, s.start AS window_start, s.start + 6 AS window_end
  FROM starts s JOIN best b ON s.start = b.start
)
SELECT * FROM cohort
