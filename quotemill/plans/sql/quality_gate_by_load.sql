SELECT load_id,
       count(*) AS n_rows,
       n_rows - count(id) AS n_errors,
       n_rows - count(price) AS n_warnings,
       if(n_errors > 0, 'error', if(n_warnings > 0, 'warn', 'pass')) AS status,
       if(n_errors > 0, 0, n_rows) AS n_published
FROM raw
GROUP BY load_id
