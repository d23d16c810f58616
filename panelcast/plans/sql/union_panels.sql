SELECT unique_id, ds, y, is_holiday, temperature, humidity, id, CAST(NULL AS BIGINT) AS arrival_id FROM panel_history
UNION ALL
SELECT unique_id, ds, y, is_holiday, temperature, humidity, CAST(NULL AS BIGINT), arrival_id FROM panel_arrivals
