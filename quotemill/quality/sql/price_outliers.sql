WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY report_date) AS n FROM panel WHERE price >= 0
)
SELECT own.coin_id, own.report_date, own.price,
       median(other.price) AS neighbour_median,
       own.price / neighbour_median AS ratio
FROM numbered own
JOIN numbered other ON other.coin_id = own.coin_id AND abs(other.n - own.n) BETWEEN 1 AND 3
GROUP BY own.coin_id, own.report_date, own.price
HAVING count(*) >= 3 AND neighbour_median > 0 AND round(ratio, 9) NOT BETWEEN 0.2 AND 5
