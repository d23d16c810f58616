SELECT unique_id, ds, y, is_holiday, temperature FROM panel_history
