WITH RECURSIVE numbered AS (
    SELECT coin_id, report_date, price, row_number() OVER (PARTITION BY coin_id ORDER BY report_date) AS n
    FROM panel
    WHERE price > 0
),
smoothed(n, coin_id, report_date, ema_12, ema_26, macd_signal) AS (
    SELECT n, coin_id, report_date, price, price, 0::DOUBLE FROM numbered WHERE n = 1
    UNION ALL
    SELECT next.n, next.coin_id, next.report_date,
           (2 * price + 11 * ema_12) / 13 AS fast,
           (2 * price + 25 * ema_26) / 27 AS slow,
           (2 * (fast - slow) + 8 * macd_signal) / 10
    FROM smoothed JOIN numbered next ON next.coin_id = smoothed.coin_id AND next.n = smoothed.n + 1
)
SELECT coin_id, report_date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM smoothed
