SELECT id, unique_id, ds, y, is_holiday, temperature, humidity FROM panel_history
WHERE ds >= (SELECT max(ds) FROM panel_history) - INTERVAL 8760 HOUR
