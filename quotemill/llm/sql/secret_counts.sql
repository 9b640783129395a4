WITH matches AS (
    SELECT doc_id, coalesce(text, '') AS t,
           regexp_extract_all(
               translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([a-z0-9+/_.=-]+)', 2) AS assigned,
           regexp_extract_all(t, 'AKIA[A-Z0-9]+') AS access_ids,
           regexp_extract_all(t, '[0-9a-f]+') AS hex_runs
    FROM documents
)
SELECT doc_id,
       len([m FOR m IN assigned IF length(m) >= 8]) AS n_assign,
       len([m FOR m IN access_ids IF length(m) >= 16]) AS n_access,
       len([m FOR m IN hex_runs IF length(m) >= 32]) AS n_hex
FROM matches
