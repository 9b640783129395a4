WITH wanted AS (
    SELECT *, unnest(generate_series(DATE '2025-01-30', DATE '2025-05-31', INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT coin_id, min(list_id) AS list_id FROM coin_lists WHERE coin_id IS NOT NULL GROUP BY ALL)
)
SELECT coin_id, report_date, list_id,
       report_date + 1 AS logical_date,
       strftime(report_date, '%d-%m-%Y') AS request_date,
       if(count(row_id) = 0, 'absent', 'no_price') AS reason
FROM wanted LEFT JOIN keyed USING (coin_id, report_date)
GROUP BY coin_id, report_date, list_id
HAVING count(price) = 0
