SELECT report_date,
       count(coin_id) AS n_members,
       coalesce(sum(previous_cap * daily_return) / sum(previous_cap), 0) AS index_return,
       100 * product(1 + index_return) OVER (ORDER BY report_date) AS index_level
FROM (SELECT DISTINCT report_date FROM panel)
LEFT JOIN (SELECT * FROM day_returns WHERE previous_cap > 0) USING (report_date)
GROUP BY report_date
