SELECT coin_id, report_date, label,
       (5 * (row_number() OVER (PARTITION BY label ORDER BY row_index) - 1) // count(*) OVER (PARTITION BY label))::INT
           AS fold
FROM examples
WHERE split = 'train'
