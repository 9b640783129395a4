SELECT coin_id, report_date, price, lag_price_7d, target_direction
FROM features
WHERE lag_price_7d IS NOT NULL AND next_price IS NOT NULL
