SELECT row_id, id, symbol, name, image__small, report_date, COLUMNS('^market_data__'), COLUMNS('_moving_avg_7d$')
FROM raw_facts
