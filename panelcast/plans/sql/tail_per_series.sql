WITH stored AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY id DESC) AS rn FROM panel_history
  ) WHERE rn = 1
),
r AS (SELECT unique_id, ds, y, CAST(row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS INTEGER) AS rank_from_end
      FROM stored WHERE ds <= TIMESTAMPTZ '2024-01-20 12:00:00+00')
SELECT * FROM r WHERE rank_from_end <= 168
