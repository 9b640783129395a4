SELECT * FROM flat_answers WHERE report_date = DATE '2025-06-01'
