SELECT 'stored' AS origin, row_id AS origin_id, id, report_date, price, cap, volume
FROM raw ANTI JOIN flat_answers USING (id, report_date)
UNION ALL
SELECT 'loaded', response_id, id, report_date, COLUMNS('^market_data__')
FROM flat_answers
QUALIFY response_id = max(response_id) OVER (PARTITION BY id, report_date)
