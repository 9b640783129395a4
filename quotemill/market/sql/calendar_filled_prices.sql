WITH quotes AS (SELECT coin_id, report_date, price FROM panel WHERE price IS NOT NULL),
calendar AS (
    SELECT coin_id, unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM quotes
    GROUP BY coin_id
)
SELECT calendar.coin_id, calendar.report_date, price,
       (calendar.report_date - quotes.report_date)::INT AS days_stale,
       lag(price, 7) OVER coin AS price_7_days_ago,
       avg(price) OVER (coin ROWS 6 PRECEDING) AS calendar_avg_7d
FROM calendar
ASOF JOIN quotes ON calendar.coin_id = quotes.coin_id AND calendar.report_date >= quotes.report_date
WINDOW coin AS (PARTITION BY calendar.coin_id ORDER BY calendar.report_date)
