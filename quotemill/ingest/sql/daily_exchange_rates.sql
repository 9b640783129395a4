WITH rates AS (
    SELECT report_date, currency, per_usd AS rate, median(per_usd) OVER (PARTITION BY report_date, currency) AS middle
    FROM currency_quotes
    WHERE currency <> 'usd' AND per_usd > 0
)
SELECT report_date, currency, max(middle) AS per_usd, count(*) AS n_coins,
       count(*) FILTER (round(abs(rate / middle - 1), 9) > 0.05) AS n_deviating
FROM rates GROUP BY report_date, currency
