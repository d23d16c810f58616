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
),
sf AS (SELECT meter_id, us, value AS gv, coalesce(value, lag(value, 336) OVER (PARTITION BY meter_id ORDER BY us)) AS s FROM grid),
n AS (
  SELECT meter_id, us, s AS v,
    last_value(CASE WHEN s IS NOT NULL THEN us END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
    last_value(s IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
    first_value(CASE WHEN s IS NOT NULL THEN us END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY us ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS t1,
    first_value(s IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY us ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
  FROM sf
),
i AS (
  SELECT meter_id, us, v AS orig,
    CASE WHEN v IS NOT NULL THEN v
         WHEN t0 IS NOT NULL AND t1 IS NOT NULL THEN v0 + (v1 - v0) * (us - t0) / (t1 - t0)
         WHEN t0 IS NOT NULL THEN v0 END AS iv
  FROM n
),
e AS (
  SELECT i.meter_id, i.us, coalesce(iv,
      last_value(iv IGNORE NULLS) OVER (PARTITION BY i.meter_id ORDER BY i.us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(iv IGNORE NULLS) OVER (PARTITION BY i.meter_id ORDER BY i.us ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value
  FROM i
)
SELECT e.meter_id, to_timestamp((e.us) / 1000000) AS ts, e.value, g.value IS NULL AS imputed
FROM e JOIN grid g ON g.meter_id = e.meter_id AND g.us = e.us
