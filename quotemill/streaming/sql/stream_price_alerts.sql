SELECT coin_id, report_date, if(daily_return > 0, 'up', 'down') AS direction, previous_price, price, daily_return
FROM day_returns
WHERE abs(round(daily_return, 9)) >= 0.2
