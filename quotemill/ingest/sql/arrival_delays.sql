WITH coin_days AS (
    SELECT arg_min(loaded_utc::DATE - report_date - 1, row_id)::INT AS first_delay,
           arg_max(loaded_utc::DATE - report_date - 1, row_id)::INT AS final_delay
    FROM keyed
    GROUP BY coin_id, report_date
)
SELECT days_late,
       (SELECT count(*) FROM coin_days WHERE first_delay = days_late) AS n_first,
       (SELECT count(*) FROM coin_days WHERE final_delay = days_late) AS n_final,
       (SELECT avg((first_delay <= days_late)::INT) FROM coin_days) AS known_share,
       (SELECT avg((final_delay <= days_late)::INT) FROM coin_days) AS settled_share
FROM (SELECT first_delay AS days_late FROM coin_days UNION SELECT final_delay FROM coin_days)
