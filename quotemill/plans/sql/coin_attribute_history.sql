WITH flagged AS (
    SELECT *, [symbol, name, image__small] AS looks,
           looks IS DISTINCT FROM lag(looks) OVER (PARTITION BY coin_id ORDER BY report_date) AS has_changed
    FROM panel
),
versioned AS (
    SELECT *, sum(has_changed::INT) OVER (PARTITION BY coin_id ORDER BY report_date)::INT AS version FROM flagged
)
SELECT coin_id, version, symbol, name, image__small,
       min(report_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY coin_id ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current,
       count(*) AS n_days
FROM versioned
GROUP BY coin_id, version, symbol, name, image__small
