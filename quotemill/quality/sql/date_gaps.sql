SELECT coin_id, report_date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - report_date - 1)::INT AS n_days
FROM series
WHERE next_date > report_date + 1
