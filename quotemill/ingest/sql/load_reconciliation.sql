WITH entries AS (SELECT DISTINCT list_id, coin_id FROM coin_lists WHERE coin_id IS NOT NULL)
SELECT load_id, run.list_id, state,
       (SELECT count(*) FROM entries WHERE list_id = run.list_id) AS n_listed,
       count(row_id) AS n_rows,
       (SELECT count(*) FROM entries WHERE list_id = run.list_id) - count(DISTINCT entry.coin_id) AS n_missing,
       count(entry.coin_id) - count(DISTINCT entry.coin_id) AS n_repeated,
       count(row_id) - count(entry.coin_id) AS n_unexpected
FROM load_runs run
FULL JOIN raw USING (load_id)
LEFT JOIN entries entry ON entry.list_id = run.list_id AND entry.coin_id = id AND report_date = logical_date - 1
GROUP BY load_id, run.list_id, state
