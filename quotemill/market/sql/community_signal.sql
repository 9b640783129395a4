SELECT coin_id, measure,
       count(*) AS n_pairs,
       if(count(DISTINCT activity) > 1 AND count(DISTINCT daily_return) > 1, corr(activity, daily_return), NULL)
           AS correlation
FROM (
    SELECT coin_id, report_date + 1 AS report_date,
           unnest(['posts', 'comments', 'accounts']) AS measure,
           unnest([*COLUMNS('^community_data__')]) AS activity
    FROM panel
)
JOIN day_returns USING (coin_id, report_date)
WHERE activity IS NOT NULL
GROUP BY coin_id, measure
HAVING n_pairs >= 20
