-- uses: analysed_segments
WITH groups AS (
    SELECT measure, session, marker_name, count(*) AS n, count(value) AS n_valid, avg(value) AS mean_valid,
        stddev_samp(value) / sqrt(count(value)) AS se_valid
    FROM analysed_segments UNPIVOT INCLUDE NULLS (value FOR measure IN (rmssd, meanhr))
    WHERE marker_name IS NOT NULL GROUP BY ALL
)
SELECT measure, session, marker_name, n, if(n = n_valid, mean_valid, NULL) AS mean, if(n = n_valid, se_valid, NULL) AS se,
    mean - se AS low, mean + se AS high, n_valid, mean_valid, se_valid
FROM groups
