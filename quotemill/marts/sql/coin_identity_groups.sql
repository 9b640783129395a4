WITH RECURSIVE marks AS (
    SELECT id, 'name' AS kind,
           translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mark
    FROM raw
    UNION
    SELECT id, 'picture', image__small FROM raw
),
links AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM marks a JOIN marks b USING (kind, mark) WHERE mark <> '' AND a.id <> b.id
),
reached(coin_id, other) AS (
    SELECT DISTINCT id, id FROM raw WHERE id IS NOT NULL
    UNION
    SELECT coin_id, b FROM reached JOIN links ON a = other
)
SELECT coin_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY coin_id
