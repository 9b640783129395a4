WITH inputs AS (
    SELECT *, false AS from_increment FROM raw WHERE loaded_utc < TIMESTAMP '2025-05-22'
    UNION ALL
    SELECT *, true FROM raw WHERE report_date >= DATE '2025-05-13'
),
built AS (
    SELECT row_id, id, symbol, name, image__small, report_date, COLUMNS('^market_data__'),
           avg(price) OVER frame AS price_moving_avg_7d,
           avg(cap) OVER frame AS cap_moving_avg_7d,
           avg(volume) OVER frame AS volume_moving_avg_7d,
           from_increment
    FROM inputs
    WINDOW frame AS (PARTITION BY from_increment, id ORDER BY report_date NULLS LAST, row_id ROWS 6 PRECEDING)
),
batch AS (SELECT * FROM built WHERE from_increment AND report_date = DATE '2025-05-20')
SELECT * FROM built ANTI JOIN batch USING (id, report_date) WHERE NOT from_increment
UNION ALL
SELECT * FROM batch
