WITH RECURSIVE changes AS (
    SELECT coin_id, report_date,
           row_number() OVER coin AS n,
           greatest(price - lag(price) OVER coin, 0) AS gain,
           greatest(lag(price) OVER coin - price, 0) AS loss
    FROM panel
    WHERE price IS NOT NULL
    WINDOW coin AS (PARTITION BY coin_id ORDER BY report_date)
),
smoothed(n, coin_id, report_date, avg_gain, avg_loss) AS (
    SELECT max(n), coin_id, max(report_date), sum(gain) / 7, sum(loss) / 7
    FROM changes
    WHERE n <= 8
    GROUP BY coin_id
    HAVING max(n) = 8
    UNION ALL
    SELECT next.n, next.coin_id, next.report_date, (6 * avg_gain + gain) / 7, (6 * avg_loss + loss) / 7
    FROM smoothed JOIN changes next ON next.coin_id = smoothed.coin_id AND next.n = smoothed.n + 1
)
SELECT * EXCLUDE (n), if(avg_loss = 0, 100, 100 * avg_gain / (avg_gain + avg_loss)) AS rsi FROM smoothed
