-- uses: reported_metrics
WITH RECURSIVE passes AS (
    SELECT id, session, marker, rmssd, 0 AS pass, false AS removed FROM reported_metrics WHERE rmssd IS NOT NULL
    UNION ALL
    SELECT * FROM (
        SELECT id, session, marker, rmssd, pass + 1,
            abs(rmssd - avg(rmssd) OVER ()) >= 3 * nullif(stddev_samp(rmssd) OVER (), 0) AS outlier
        FROM passes WHERE NOT removed
    ) QUALIFY bool_or(outlier) OVER ()
)
SELECT id, session, marker, rmssd, max(pass) FILTER (removed) AS removed_in_round FROM passes GROUP BY ALL
