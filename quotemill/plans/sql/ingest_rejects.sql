SELECT response_id, list_id, coin_id, request_date, http_status,
       CASE WHEN NOT is_listed THEN 'unlisted'
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN report_date IS NULL THEN 'bad_date'
            WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            ELSE 'no_id' END AS reason
FROM answers ANTI JOIN flat_answers USING (response_id)
