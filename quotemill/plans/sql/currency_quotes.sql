SELECT * FROM currency_quotes
