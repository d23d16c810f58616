WITH stored AS (
  SELECT unique_id, ds, y, is_holiday, temperature, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_id, ds ORDER BY id DESC) AS rn FROM panel_history
  ) WHERE rn = 1
),
tr AS (SELECT unique_id, ds, y FROM stored WHERE ds <= (SELECT max(ds) FROM stored) - INTERVAL 24 HOUR),
l AS (SELECT unique_id, max(ds) AS L FROM tr GROUP BY unique_id),
f AS (SELECT unique_id, CAST(i AS INTEGER) AS fold, L - (4 - i) * INTERVAL 24 HOUR AS cutoff FROM l, range(0, 4) t(i))
SELECT f.unique_id, f.fold, f.cutoff, t.ds, t.y,
       (SELECT count(*) FROM tr t2 WHERE t2.unique_id = f.unique_id AND t2.ds <= f.cutoff) AS n_train
FROM f JOIN tr t ON t.unique_id = f.unique_id AND t.ds > f.cutoff AND t.ds <= f.cutoff + INTERVAL 24 HOUR
