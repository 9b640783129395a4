SELECT report_date,
       if(daily_return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY report_date, side ORDER BY abs(round(daily_return, 9)) DESC, coin_id)::INT AS place,
       coin_id, daily_return, price, volume
FROM day_returns
WHERE volume > 0 AND round(daily_return, 9) <> 0
QUALIFY place <= 10
