WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY report_date) AS n FROM panel)
SELECT own.coin_id, own.report_date,
       min(member.report_date) AS oldest_date,
       (count(*) FILTER (member.report_date < own.report_date - 7))::INT AS n_dropped,
       avg(member.price) AS full_avg,
       avg(member.price) FILTER (member.report_date >= own.report_date - 7) AS increment_avg
FROM numbered own
JOIN numbered member ON member.coin_id = own.coin_id AND member.n BETWEEN own.n - 6 AND own.n
GROUP BY ALL
HAVING n_dropped > 0
