WITH ok AS (
  SELECT run_id, finished_at, coalesce(test_rmse, cv_rmse) AS score,
         CASE WHEN test_rmse IS NOT NULL THEN 'test' WHEN cv_rmse IS NOT NULL THEN 'cv' END AS score_source
  FROM training_runs WHERE status = 'ok'
),
r AS (
  SELECT *,
    arg_min(run_id, (score, finished_at, run_id)) OVER (ORDER BY finished_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS champion_before,
    min(score) OVER (ORDER BY finished_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best,
    count(*) OVER (ORDER BY finished_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before
  FROM ok
)
SELECT run_id, score, score_source, champion_before, n_before = 0 OR score < best AS promoted FROM r
