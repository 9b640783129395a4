SELECT coin_id, n_lists,
       max(report_date) AS last_report_date,
       max(report_date) FILTER (price IS NOT NULL) AS last_priced_date,
       (DATE '2025-06-01' - last_report_date) * 24 AS age_hours,
       if(age_hours IS NULL, 'missing', if(age_hours > 24, 'warn', 'pass')) AS status
FROM (SELECT coin_id, count(DISTINCT list_id) AS n_lists FROM coin_lists WHERE coin_id IS NOT NULL GROUP BY ALL)
LEFT JOIN raw ON id = coin_id
GROUP BY coin_id, n_lists
