SELECT id, unique_id, ds, y, is_holiday, temperature, humidity FROM panel_history
