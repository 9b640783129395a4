WITH days AS (
    SELECT report_date, 6 * (row_number() OVER (ORDER BY report_date) - 1) // count(*) OVER () AS block
    FROM (SELECT DISTINCT report_date FROM examples WHERE split = 'train')
),
folds AS (
    SELECT block AS tested, min(report_date) AS fold_start FROM days WHERE block > 0 GROUP BY block
)
SELECT (tested - 1)::INT AS fold, coin_id, report_date, label, next_date AS label_date, fold_start,
       CASE WHEN block = tested THEN 'test' WHEN next_date < fold_start THEN 'train' ELSE 'purged' END AS role
FROM examples JOIN days USING (report_date) JOIN folds ON block <= tested
WHERE split = 'train'
