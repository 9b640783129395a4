SELECT coin_id,
       row_number() OVER (ORDER BY coin_id) - 1 AS coin_code,
       count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test,
       n_train = 0 AS unseen
FROM examples
GROUP BY coin_id
