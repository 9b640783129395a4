SELECT time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(fetched_at))) - to_minutes(back) AS window_start,
       count(*) AS n_answers,
       count(*) FILTER (http_status = 200) AS n_ok,
       count(*) FILTER (http_status = 404) AS n_not_found,
       count(*) FILTER (http_status = 429) AS n_rate_limited,
       count(*) FILTER (coalesce(http_status, 0) NOT IN (200, 404, 429)) AS n_other,
       1 - n_ok / n_answers AS failure_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM answers)
GROUP BY window_start
