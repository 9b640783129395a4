WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY report_date) AS n FROM panel)
SELECT own.coin_id, own.symbol, own.name, own.image__small, own.report_date, own.price, own.cap, own.volume,
       avg(member.price) AS price_moving_avg_7d,
       avg(member.cap) AS cap_moving_avg_7d,
       avg(member.volume) AS volume_moving_avg_7d
FROM numbered own
JOIN numbered member
  ON member.coin_id = own.coin_id AND member.n BETWEEN own.n - 6 AND own.n AND member.report_date >= own.report_date - 7
GROUP BY ALL
