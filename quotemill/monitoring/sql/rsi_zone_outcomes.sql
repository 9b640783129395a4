SELECT date_trunc('month', report_date)::DATE AS month,
       if(round(rsi_7d, 6) < 30, 'oversold', if(round(rsi_7d, 6) > 70, 'overbought', 'neutral')) AS zone,
       count(*) AS n_examples,
       count(DISTINCT coin_id) AS n_coins,
       avg(label) AS up_share
FROM examples
GROUP BY ALL
