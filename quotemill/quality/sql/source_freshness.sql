SELECT max(report_date) AS max_report_date,
       (DATE '2025-06-01' - max_report_date) * 24 + 8.5::DOUBLE AS age_hours,
       if(age_hours <= 24, 'pass', 'warn') AS status
FROM raw
