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
hourly AS (
  SELECT meter_id, to_timestamp((floor(epoch_us(ts) / 3600000000) * 3600000000) / 1000000) AS hour, sum(value) AS y, count(*) AS n_readings
  FROM dedup GROUP BY ALL
),
ids AS (SELECT meter_id, row_number() OVER (ORDER BY meter_id) - 1 AS p FROM (SELECT DISTINCT meter_id FROM hourly)),
lab AS (SELECT meter_id, 'group_' || CAST(CAST(floor(p / 20) AS BIGINT) + 1 AS VARCHAR) AS unique_id FROM ids)
SELECT l.unique_id, h.hour AS ds, sum(h.y) AS y, count(*) AS n_meters
FROM hourly h JOIN lab l ON l.meter_id = h.meter_id GROUP BY ALL
