WITH mates AS (
    SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(DISTINCT list_id) AS n_lists
    FROM coin_lists a JOIN coin_lists b USING (list_id)
    WHERE a.coin_id < b.coin_id
    GROUP BY ALL
)
SELECT coin_a, coin_b, n_lists,
       count(*) AS n_days,
       if(count(DISTINCT a.daily_return) > 1 AND count(DISTINCT b.daily_return) > 1,
          corr(a.daily_return, b.daily_return), NULL) AS correlation
FROM mates
JOIN day_returns a ON a.coin_id = coin_a
JOIN day_returns b ON b.coin_id = coin_b AND b.report_date = a.report_date
GROUP BY coin_a, coin_b, n_lists
HAVING n_days >= 20
