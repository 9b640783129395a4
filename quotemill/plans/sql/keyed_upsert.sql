SELECT row_id, id, report_date, price, cap, volume, date_trunc('month', loaded_utc)::DATE AS batch_month
FROM raw
QUALIFY id IS NULL OR report_date IS NULL OR batch_month = max(batch_month) OVER (PARTITION BY id, report_date)
