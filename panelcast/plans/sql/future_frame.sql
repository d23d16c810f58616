SELECT unique_id, CAST(s AS INTEGER) AS step, last + s * INTERVAL 1 HOUR AS ds
FROM (SELECT unique_id, max(ds) AS last FROM panel_history GROUP BY unique_id), range(1, 25) t(s)
