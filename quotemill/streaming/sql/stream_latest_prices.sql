SELECT coin_id, report_date, row_id, price, cap, volume,
       count(*) OVER coin AS n_rows,
       min(report_date) OVER coin AS first_date
FROM keyed
WHERE price IS NOT NULL
WINDOW coin AS (PARTITION BY coin_id)
QUALIFY row_number() OVER (coin ORDER BY report_date DESC, row_id DESC) = 1
