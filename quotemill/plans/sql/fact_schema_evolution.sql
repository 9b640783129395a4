SELECT coin_id, report_date,
       if(report_date < DATE '2025-04-24', image__small, NULL) AS image__small,
       price,
       if(report_date < DATE '2025-04-24', NULL, community_data__reddit_average_posts_48h) AS posts_48h
FROM panel
