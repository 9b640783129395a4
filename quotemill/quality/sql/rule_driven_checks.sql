WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_prices)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
),
tallies AS (
    SELECT column_name, min(text) AS text, try_cast(min(text) AS DOUBLE) AS x, count(*) AS n
    FROM cells JOIN (DESCRIBE raw_prices) USING (column_name)
    GROUP BY column_name, if(column_type = 'DOUBLE' AND cells.text = '-0.0', '0.0', cells.text)
),
rules AS (
    SELECT quality_rules.*,
           split_part(expression, ' ', 1) AS comparison,
           try_cast(split_part(expression, ' ', 2) AS DOUBLE) AS bound,
           CASE WHEN test IN ('not_null', 'unique') THEN column_type IS NOT NULL
                WHEN test = 'accepted_range' THEN column_type = 'DOUBLE'
                WHEN test = 'expression_is_true'
                THEN column_type = 'DOUBLE' AND regexp_full_match(expression, '(<|<=|>|>=|=|<>) -?\d+(\.\d+)?')
           END AS is_valid
    FROM quality_rules LEFT JOIN (DESCRIBE raw_prices) USING (column_name)
)
SELECT rule_id, column_name, test,
       if(is_valid, coalesce(sum(CASE test
           WHEN 'not_null' THEN if(text IS NULL, n, 0)
           WHEN 'unique' THEN if(text IS NOT NULL AND n > 1, 1, 0)
           WHEN 'accepted_range'
           THEN if(x < min_value OR x > max_value OR (NOT inclusive AND x IN (min_value, max_value)), n, 0)
           ELSE if(x IS NOT NULL AND NOT contains(comparison, if(x < bound, '<', if(x > bound, '>', '='))), n, 0)
       END), 0), NULL)::BIGINT AS failures,
       CASE WHEN failures IS NULL THEN 'invalid' WHEN failures = 0 THEN 'pass'
            WHEN lower(severity) = 'warn' THEN 'warn' ELSE 'error' END AS status
FROM rules LEFT JOIN tallies USING (column_name)
GROUP BY rule_id, column_name, test, is_valid, severity
