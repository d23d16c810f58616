SELECT count(*) AS n_rows, count(DISTINCT unique_id) AS n_series, min(ds) AS min_ds, max(ds) AS max_ds,
       min(y) AS min_y, max(y) AS max_y,
       (SELECT count(*) FROM (SELECT unique_id, ds FROM panel_history GROUP BY ALL HAVING count(*) > 1)) AS n_dup_keys
FROM panel_history
