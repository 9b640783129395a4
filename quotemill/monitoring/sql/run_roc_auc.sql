WITH scored AS (SELECT * FROM judged WHERE actual IS NOT NULL AND prob_up BETWEEN 0 AND 1),
areas AS (
    SELECT run_id, avg((sign(rise.prob_up - fall.prob_up) + 1) / 2) AS roc_auc
    FROM scored rise JOIN scored fall USING (run_id)
    WHERE rise.actual = 1 AND fall.actual = 0
    GROUP BY run_id
)
SELECT run_id,
       count(*) FILTER (actual = 1) AS n_up,
       count(*) FILTER (actual = 0) AS n_down,
       roc_auc,
       avg((prob_up - actual) ** 2) AS brier_score
FROM scored LEFT JOIN areas USING (run_id)
GROUP BY ALL
