WITH loaded AS (
    SELECT row_id, NULL AS response_id, coin_id, report_date, price FROM keyed
    UNION ALL
    SELECT NULL, response_id, id, report_date, market_data__current_price__usd
    FROM flat_answers
    WHERE report_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-10'
),
numbered AS (
    SELECT coin_id, report_date,
           first(price ORDER BY response_id DESC NULLS LAST, row_id DESC) AS price,
           row_number() OVER (PARTITION BY coin_id ORDER BY report_date) AS n
    FROM loaded
    GROUP BY coin_id, report_date
)
SELECT own.coin_id, own.report_date, own.price, avg(member.price) AS price_moving_avg_7d
FROM numbered own
JOIN numbered member
  ON member.coin_id = own.coin_id AND member.n BETWEEN own.n - 6 AND own.n AND member.report_date >= own.report_date - 7
WHERE own.report_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-10'
GROUP BY ALL
