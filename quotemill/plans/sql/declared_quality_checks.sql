SELECT *, failures = 0 AS passed
FROM (VALUES
    ('source', 'not_null', 'id', 'error', (SELECT count(*) - count(id) FROM raw)),
    ('source', 'not_null', 'market_data__current_price__usd', 'warn', (SELECT count(*) - count(price) FROM raw)),
    ('fact', 'not_null', 'id', 'error', (SELECT count(*) - count(id) FROM raw_facts)),
    ('fact', 'not_null', 'report_date', 'error', (SELECT count(*) - count(report_date) FROM raw_facts)),
    ('fact', 'not_null', 'market_data__current_price__usd', 'error', (SELECT count(*) - count(price) FROM raw_facts)),
    ('fact', 'not_null', 'price_moving_avg_7d', 'warn', (SELECT count(*) - count(price_moving_avg_7d) FROM raw_facts)),
    ('fact', 'accepted_range', 'market_data__current_price__usd', 'error',
     (SELECT count(*) FROM raw_facts WHERE price < 0)),
    ('fact', 'expression_is_true', 'price_moving_avg_7d', 'error',
     (SELECT count(*) FROM raw_facts WHERE price_moving_avg_7d < 0))
) checks(table_name, check_name, column_name, severity, failures)
