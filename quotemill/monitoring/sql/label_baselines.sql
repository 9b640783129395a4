SELECT coin_id,
       count(*) FILTER (label = 1) AS n_up,
       count(*) FILTER (label = 0) AS n_down,
       count(*) FILTER (label = -1) AS n_other,
       count(*) - count(label) AS n_unlabelled,
       greatest(n_up, n_down) / nullif(n_up + n_down, 0) AS majority_accuracy,
       avg((label = previous)::INT) FILTER (label >= 0 AND previous >= 0) AS repeat_accuracy
FROM (
    SELECT coin_id, target_direction AS label, lag(label) OVER (PARTITION BY coin_id ORDER BY report_date) AS previous
    FROM features
)
GROUP BY coin_id
