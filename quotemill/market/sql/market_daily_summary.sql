SELECT report_date,
       count(*) AS n_coins,
       coalesce(sum(cap) FILTER (cap > 0), 0) AS total_cap,
       coalesce(sum(volume) FILTER (volume > 0), 0) AS total_volume,
       first(coin_id ORDER BY cap DESC, coin_id) FILTER (cap > 0) AS top_coin_id,
       max(cap) FILTER (cap > 0) / total_cap AS dominance,
       count(*) FILTER (daily_return > 0) AS n_up,
       count(*) FILTER (daily_return < 0) AS n_down,
       median(daily_return) AS median_return
FROM panel LEFT JOIN (SELECT coin_id, report_date, daily_return FROM day_returns) USING (coin_id, report_date)
GROUP BY report_date
