SELECT id, report_date,
       count(*) AS n_rows,
       count(DISTINCT load_id) AS n_loads,
       count(DISTINCT [price, cap, volume]) AS n_variants,
       max(row_id) AS last_row_id
FROM keyed
GROUP BY id, report_date
HAVING n_rows > 1
