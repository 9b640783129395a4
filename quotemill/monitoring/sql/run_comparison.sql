WITH successions AS (
    SELECT run_id, list_id, lag(run_id) OVER (PARTITION BY list_id ORDER BY started_at, run_id) AS previous_run_id
    FROM training_runs
    WHERE status = 'FINISHED'
    QUALIFY previous_run_id IS NOT NULL
),
verdicts AS (
    SELECT run_id, coin_id, report_date, arg_max(predicted = actual, prediction_id) AS is_right
    FROM judged
    WHERE actual IS NOT NULL AND predicted IN (0, 1)
    GROUP BY ALL
)
SELECT s.*,
       count(earlier.is_right) AS n_shared,
       count(*) FILTER (later.is_right > earlier.is_right) AS n_fixed,
       count(*) FILTER (later.is_right < earlier.is_right) AS n_broken,
       (n_fixed - n_broken) / nullif(n_shared, 0) AS accuracy_gain
FROM successions s
LEFT JOIN verdicts later ON later.run_id = s.run_id
LEFT JOIN verdicts earlier
  ON earlier.run_id = previous_run_id AND earlier.coin_id = later.coin_id AND earlier.report_date = later.report_date
GROUP BY s.run_id, s.list_id, s.previous_run_id
