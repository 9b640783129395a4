WITH due AS (
    SELECT *, unnest(generate_series(DATE '2025-01-31', DATE '2025-06-11', INTERVAL 1 DAY))::DATE AS logical_date
    FROM (SELECT DISTINCT list_id FROM coin_lists)
)
SELECT list_id, logical_date,
       logical_date - 1 AS report_date,
       count(load_id) AS n_attempts,
       first(state ORDER BY started_at DESC, load_id DESC) AS last_state,
       row_number() OVER (PARTITION BY list_id ORDER BY logical_date)::INT AS run_order
FROM due LEFT JOIN load_runs USING (list_id, logical_date)
GROUP BY list_id, logical_date
HAVING count(*) FILTER (state = 'success') = 0
