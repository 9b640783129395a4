WITH calls AS (
    SELECT * FROM logged_predictions
    WHERE predicted IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY coin_id, report_date ORDER BY scored_at DESC, prediction_id DESC) = 1
)
SELECT calls.report_date,
       count(*) FILTER (predicted = 1) AS n_up,
       count(*) FILTER (predicted = 0) AS n_down,
       avg(daily_return) FILTER (predicted = 1) AS mean_return_up,
       avg(daily_return) FILTER (predicted = 0) AS mean_return_down
FROM calls JOIN day_returns next ON next.coin_id = calls.coin_id AND next.report_date = calls.report_date + 1
GROUP BY calls.report_date
