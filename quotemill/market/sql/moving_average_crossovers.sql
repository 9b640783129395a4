WITH trend_starts AS (
    SELECT *, if(price > price_moving_avg_7d, 'above', 'below') AS side
    FROM series
    WHERE abs(price - price_moving_avg_7d) > 1e-9 * abs(price_moving_avg_7d)
    QUALIFY side IS DISTINCT FROM lag(side) OVER (PARTITION BY coin_id ORDER BY report_date)
)
SELECT coin_id, report_date, side, price, price_moving_avg_7d,
       (report_date - lag(report_date) OVER (PARTITION BY coin_id ORDER BY report_date))::INT AS days_in_trend
FROM trend_starts
QUALIFY days_in_trend IS NOT NULL
