SELECT coin_id, report_date,
       if(report_date = DATE '2025-05-31', 'insert', 'update') AS action,
       price, lag_price_1d, lag_price_7d, price_moving_avg_7d,
       if(action = 'insert', NULL, target_direction) AS target_direction
FROM features
WHERE DATE '2025-05-31' IN (report_date, next_date)
