WITH observed AS (
    UNPIVOT (SELECT report_date, COLUMNS('_diff_[17]d$') FROM features) ON COLUMNS('_diff_') INTO NAME feature VALUE x
),
baselines AS (
    SELECT feature, list(x ORDER BY x) AS sorted FROM observed WHERE report_date < DATE '2025-03-01' GROUP BY ALL
),
deciles AS (SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM baselines),
periods AS (
    SELECT feature,
           if(report_date < DATE '2025-03-01', NULL, date_trunc('month', report_date)::DATE) AS month,
           list(len(list_filter(edges, lambda edge: edge < x))) AS bins
    FROM observed JOIN deciles USING (feature)
    GROUP BY feature, month
),
shares AS (
    SELECT feature, month, len(bins) AS n_values, bin,
           (len(list_filter(bins, lambda b: b = bin)) + 0.5::DOUBLE) / (len(bins) + 5) AS share
    FROM (SELECT *, unnest(range(10)) AS bin FROM periods)
)
SELECT feature, p.month, p.n_values, sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares p JOIN shares q USING (feature, bin)
WHERE p.month IS NOT NULL AND q.month IS NULL
GROUP BY ALL
