SELECT coin_id, report_date, label, row_index, split FROM examples
