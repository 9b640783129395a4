SELECT run_id,
       count(*) AS n_scored,
       avg((actual = predicted)::INT) AS accuracy,
       coalesce(avg(actual) FILTER (predicted = 1), 0) AS precision,
       coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall,
       coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1_score
FROM judged
WHERE actual IS NOT NULL AND predicted IN (0, 1)
GROUP BY run_id
