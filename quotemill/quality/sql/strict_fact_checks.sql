SELECT 'fact' AS table_name, check_name, column_name, 'error' AS severity, failures, failures = 0 AS passed
FROM (
    SELECT 'unique' AS check_name, 'id, report_date' AS column_name, count(*) AS failures
    FROM (SELECT 1 FROM keyed GROUP BY id, report_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'accepted_range', 'market_data__total_volume__usd', count(*) FROM raw WHERE volume < 0
)
