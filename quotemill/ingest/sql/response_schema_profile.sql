WITH RECURSIVE walked(response_id, path, value) AS (
    SELECT response_id, NULL::VARCHAR, document FROM answers WHERE http_status = 200 AND document IS NOT NULL
    UNION ALL
    SELECT response_id, concat_ws('__', path, entry.key), coalesce(entry.value, 'null'::JSON)
    FROM (
        SELECT response_id, path, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS entry
        FROM walked
        WHERE json_type(value) = 'OBJECT'
    )
)
SELECT path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(value))
            ELSE 'number' END AS json_type,
       count(DISTINCT response_id) AS n_documents,
       regexp_full_match(
           path,
           'id|symbol|name|image__(thumb|small)|market_data__(current_price|market_cap|total_volume)__usd'
           || '|community_data__reddit_(average_posts|average_comments|accounts_active)_48h'
       ) AS is_loaded
FROM walked
WHERE json_type(value) <> 'OBJECT'
GROUP BY ALL
