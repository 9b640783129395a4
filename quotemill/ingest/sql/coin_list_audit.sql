WITH loaded AS (SELECT DISTINCT id, strip_accents(lower(trim(id, ' '))) AS spelling FROM raw WHERE id IS NOT NULL),
entries AS (
    SELECT *,
           slot > min(slot) OVER (PARTITION BY list_id, coin_id) AS is_repeated,
           EXISTS (FROM loaded WHERE id = coin_id) AS is_loaded,
           (SELECT min(id) FROM loaded WHERE spelling = strip_accents(lower(trim(coin_id, ' ')))) AS similar_id
    FROM coin_lists
)
SELECT list_id, slot, coin_id,
       CASE WHEN coalesce(trim(coin_id, ' '), '') = '' THEN 'blank'
            WHEN is_repeated THEN 'repeated'
            WHEN NOT is_loaded THEN if(similar_id IS NULL, 'unknown', 'misspelt') END AS problem,
       if(problem = 'misspelt', similar_id, NULL) AS suggestion
FROM entries
WHERE problem IS NOT NULL
