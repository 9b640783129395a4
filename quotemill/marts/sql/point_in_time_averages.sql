WITH visible AS (
    SELECT own.coin_id, own.report_date, is_final, member.report_date AS member_date,
           arg_max_null(member.price, member.row_id) AS price
    FROM (SELECT *, unnest([false, true]) AS is_final FROM panel) own
    JOIN keyed member
      ON member.coin_id = own.coin_id AND member.report_date BETWEEN own.report_date - 7 AND own.report_date
    WHERE is_final OR member.loaded_utc::DATE <= own.report_date + 1
    GROUP BY ALL
),
framed AS (
    SELECT * FROM visible
    QUALIFY row_number() OVER (PARTITION BY coin_id, report_date, is_final ORDER BY member_date DESC) <= 7
)
SELECT coin_id, report_date,
       bool_or(NOT is_final AND member_date = report_date) AS was_known,
       max(price) FILTER (NOT is_final AND member_date = report_date) AS known_price,
       if(was_known, avg(price) FILTER (NOT is_final), NULL) AS known_avg,
       max(price) FILTER (is_final AND member_date = report_date) AS final_price,
       avg(price) FILTER (is_final) AS final_avg
FROM framed
GROUP BY coin_id, report_date
