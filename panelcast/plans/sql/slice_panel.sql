WITH stored AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY id DESC) AS rn FROM panel_history
  ) WHERE rn = 1
)
SELECT unique_id, ds, y FROM stored
WHERE unique_id IN ('group_1', 'group_2') AND (DATE '1970-01-01' + CAST(floor(epoch_us(ds) / 86400000000) AS INTEGER)) = DATE '2024-01-01'
