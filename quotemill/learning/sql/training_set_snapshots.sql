WITH known AS (
    SELECT run_id, coin_id, report_date, row_id, price
    FROM training_runs
    JOIN (SELECT DISTINCT list_id, coin_id FROM coin_lists) USING (list_id)
    JOIN keyed USING (coin_id)
    WHERE status = 'FINISHED' AND loaded_at <= started_at
    QUALIFY row_id = max(row_id) OVER (PARTITION BY run_id, coin_id, report_date)
),
labelled AS (
    SELECT *, (lead(price) OVER coin > price)::INT AS label
    FROM known
    WINDOW coin AS (PARTITION BY run_id, coin_id ORDER BY report_date)
    QUALIFY lead(price) OVER coin <> price AND lag(price, 7) OVER coin IS NOT NULL
)
SELECT l.*,
       if(row_number() OVER (PARTITION BY run_id ORDER BY report_date, coin_id)
              <= count(*) OVER (PARTITION BY run_id) * 4 // 5, 'train', 'test') AS split,
       examples.label AS current_label
FROM labelled l LEFT JOIN examples USING (coin_id, report_date)
