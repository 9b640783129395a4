SELECT coin_id,
       count(*) AS n_days,
       if(count(DISTINCT market) > 1, regr_slope(own, market), NULL) AS beta,
       if(count(DISTINCT market) > 1, regr_intercept(own, market), NULL) AS alpha,
       if(count(DISTINCT market) > 1 AND count(DISTINCT own) > 1, corr(own, market) ** 2, NULL) AS r_squared
FROM (SELECT coin_id, report_date, daily_return AS own FROM day_returns)
JOIN (SELECT report_date, avg(daily_return) AS market FROM day_returns GROUP BY ALL) USING (report_date)
GROUP BY coin_id
HAVING n_days >= 20
