SELECT row_id, id, report_date,
       concat_ws(',',
           if(id IS NULL, 'null_id', NULL),
           if(report_date IS NULL, 'null_date', NULL),
           if(price IS NULL, 'null_price', NULL),
           if(price < 0, 'negative_price', NULL),
           if(volume < 0, 'negative_volume', NULL),
           if(is_superseded, 'superseded', NULL)
       ) AS reasons
FROM raw
LEFT JOIN (SELECT row_id, true AS is_superseded FROM keyed ANTI JOIN panel USING (row_id)) USING (row_id)
WHERE reasons <> ''
