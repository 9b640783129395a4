SELECT report_date,
       count(*) AS n_predictions,
       count(actual) AS n_resolved,
       count(*) FILTER (actual = predicted) AS n_correct,
       n_correct / nullif(n_resolved, 0) AS accuracy
FROM judged
WHERE report_date IS NOT NULL AND predicted IN (0, 1)
GROUP BY report_date
