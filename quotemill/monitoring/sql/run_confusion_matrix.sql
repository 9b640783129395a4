SELECT run_id, actual, predicted, count(prediction_id) AS n
FROM (
    SELECT run_id, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
    FROM (SELECT DISTINCT run_id FROM logged_predictions)
)
LEFT JOIN judged USING (run_id, actual, predicted)
GROUP BY ALL
