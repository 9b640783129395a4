SELECT row_id, coin_id, report_date,
       lag(price) OVER versions AS old_price,
       price AS new_price,
       (new_price - old_price) / nullif(old_price, 0) AS relative_change,
       (loaded_utc::DATE - report_date - 1)::INT AS days_late
FROM keyed
WINDOW versions AS (PARTITION BY coin_id, report_date ORDER BY row_id)
QUALIFY row_number() OVER versions > 1 AND new_price IS DISTINCT FROM old_price
