SELECT coin_id, period,
       date_trunc(period, report_date)::DATE AS period_start,
       first(price ORDER BY report_date) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       last(price ORDER BY report_date) AS close_price,
       count(*)::INT AS n_days,
       coalesce(sum(volume) FILTER (volume > 0), 0) AS total_volume,
       sum(price * volume) FILTER (volume > 0) / total_volume AS weighted_price
FROM (SELECT *, unnest(['week', 'month']) AS period FROM panel WHERE price > 0)
GROUP BY ALL
