WITH old_panel AS (
    SELECT * FROM keyed
    WHERE loaded_utc < TIMESTAMP '2025-05-22'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY coin_id, report_date)
),
frames AS (
    SELECT is_new, coin_id, report_date, avg(price) OVER frame AS average, list(row_id) OVER frame AS members
    FROM (SELECT *, false AS is_new FROM old_panel UNION ALL SELECT *, true FROM panel)
    WINDOW frame AS (PARTITION BY is_new, coin_id ORDER BY report_date ROWS 6 PRECEDING)
)
SELECT coin_id, report_date,
       if(before.members IS NULL, 'insert', 'update') AS action,
       before.average AS old_avg,
       after.average AS new_avg
FROM (FROM frames WHERE is_new) after
LEFT JOIN (FROM frames WHERE NOT is_new) before USING (coin_id, report_date)
WHERE list_sort(after.members) IS DISTINCT FROM list_sort(before.members)
