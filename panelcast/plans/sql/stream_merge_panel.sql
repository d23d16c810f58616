WITH merged AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity, source FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY side DESC, seq DESC) AS rn FROM (
      SELECT unique_id, ds, y, is_holiday, temperature, humidity, 'history' AS source, 0 AS side, id AS seq
      FROM panel_history
      UNION ALL
      SELECT unique_id, ds, y, is_holiday, temperature, humidity, 'arrival', 1, arrival_id
      FROM panel_arrivals WHERE y IS NOT NULL
    )
  ) WHERE rn = 1
)
SELECT * FROM merged
