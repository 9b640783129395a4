WITH falls AS (
    SELECT coin_id, report_date, price,
           max(price) OVER (PARTITION BY coin_id ORDER BY report_date) AS peak,
           1 - price / peak AS drawdown
    FROM panel
    WHERE price > 0
),
worst AS (
    SELECT coin_id, peak, drawdown AS max_drawdown, if(drawdown > 0, report_date, NULL) AS trough_date
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY drawdown DESC, report_date) = 1
)
SELECT coin_id, max_drawdown,
       max(report_date) FILTER (report_date < trough_date AND price = worst.peak) AS peak_date,
       trough_date,
       min(report_date) FILTER (report_date > trough_date AND price >= worst.peak) AS recovery_date
FROM worst JOIN falls USING (coin_id)
GROUP BY ALL
