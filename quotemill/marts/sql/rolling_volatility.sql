SELECT coin_id, report_date,
       stddev_samp(price) OVER (PARTITION BY coin_id ORDER BY report_date ROWS 6 PRECEDING) AS volatility_7d,
       avg_gain, avg_loss
FROM features
