SELECT coin_id, report_date,
       price, COLUMNS('^(lag_price_.*|price_moving_avg_7d)$'),
       cap, COLUMNS('^(lag_cap_.*|cap_moving_avg_7d)$'),
       volume, COLUMNS('^(lag_volume_.*|volume_moving_avg_7d)$'),
       COLUMNS('_diff_'), rsi_7d, target_direction
FROM features
