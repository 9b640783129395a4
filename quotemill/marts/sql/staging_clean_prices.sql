SELECT coin_id, report_date, row_id,
       nullif(trim(symbol, ' '), '') AS symbol,
       nullif(trim(name, ' '), '') AS name,
       price, cap, volume,
       community_data__reddit_average_posts_48h AS posts_48h,
       community_data__reddit_average_comments_48h AS comments_48h,
       community_data__reddit_accounts_active_48h AS accounts_active_48h,
       n_versions
FROM panel
JOIN (SELECT coin_id, report_date, count(*) AS n_versions FROM keyed GROUP BY ALL) USING (coin_id, report_date)
