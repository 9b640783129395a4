WITH ranked AS (
    SELECT coin_id, report_date, cap,
           rank() OVER by_size AS cap_rank,
           sum(cap) OVER by_size / sum(cap) OVER (PARTITION BY report_date) AS cumulative_share
    FROM panel
    WHERE cap > 0
    WINDOW by_size AS (PARTITION BY report_date ORDER BY cap DESC)
)
SELECT today.coin_id, today.report_date, today.cap, today.cap_rank,
       before.cap_rank - today.cap_rank AS rank_gain_7d,
       today.cumulative_share
FROM ranked today
LEFT JOIN ranked before ON before.coin_id = today.coin_id AND before.report_date = today.report_date - 7
