WITH numbered AS (
    SELECT coin_id, report_date, price, next_date,
           row_number() OVER (PARTITION BY coin_id ORDER BY report_date)
               - row_number() OVER (PARTITION BY coin_id, price ORDER BY report_date) AS island
    FROM series
)
SELECT coin_id, min(report_date) AS first_date, max(report_date) AS last_date, price, count(*) AS n_rows,
       bool_or(next_date IS NULL) AS is_ongoing
FROM numbered
WHERE price IS NOT NULL
GROUP BY coin_id, price, island
HAVING count(*) >= 3
