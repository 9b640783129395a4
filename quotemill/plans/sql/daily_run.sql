WITH loaded AS (
    SELECT row_id, NULL AS response_id, id, report_date, price FROM raw
    UNION ALL
    SELECT NULL, response_id, id, report_date, market_data__current_price__usd
    FROM flat_answers
    WHERE report_date = DATE '2025-06-01'
)
SELECT response_id, id, report_date, price,
       avg(price) OVER (PARTITION BY id ORDER BY report_date, row_id NULLS LAST, response_id ROWS 6 PRECEDING)
           AS price_moving_avg_7d,
       NOT EXISTS (FROM loaded WHERE id IS NULL OR report_date IS NULL OR price IS NULL OR price < 0) AS gate_passed
FROM loaded
WHERE report_date >= DATE '2025-05-25'
QUALIFY response_id IS NOT NULL
