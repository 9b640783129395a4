SELECT coin_id, report_date, row_id, price, cap, volume, COLUMNS('_moving_avg_7d$') FROM series
