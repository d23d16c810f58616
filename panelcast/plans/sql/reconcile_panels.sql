WITH stored AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY id DESC) AS rn FROM panel_history
  ) WHERE rn = 1
),
merged AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity, source FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY side DESC, seq DESC) AS rn FROM (
      SELECT unique_id, ds, y, is_holiday, temperature, humidity, 'history' AS source, 0 AS side, id AS seq
      FROM panel_history
      UNION ALL
      SELECT unique_id, ds, y, is_holiday, temperature, humidity, 'arrival', 1, arrival_id
      FROM panel_arrivals WHERE y IS NOT NULL
    )
  ) WHERE rn = 1
),
j AS (
  SELECT a.unique_id AS ia, b.unique_id AS ib,
    (a.y IS NOT DISTINCT FROM b.y AND a.is_holiday IS NOT DISTINCT FROM b.is_holiday
     AND a.temperature IS NOT DISTINCT FROM b.temperature AND a.humidity IS NOT DISTINCT FROM b.humidity) AS same
  FROM stored a FULL OUTER JOIN merged b ON a.unique_id = b.unique_id AND a.ds = b.ds
)
SELECT count(*) FILTER (WHERE ia IS NOT NULL AND ib IS NOT NULL AND NOT same) AS n_changed,
       count(*) FILTER (WHERE ib IS NULL) AS n_only_a,
       count(*) FILTER (WHERE ia IS NULL) AS n_only_b,
       count(*) FILTER (WHERE ia IS NOT NULL AND ib IS NOT NULL AND same) AS n_same
FROM j
