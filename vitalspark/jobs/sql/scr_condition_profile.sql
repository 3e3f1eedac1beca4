-- uses: scr_aggregated
WITH groups AS (
    SELECT session, aggregated_marker, count(*) AS n, count(scr_increase_std) AS n_valid,
        avg(scr_increase_std) AS mean_valid, stddev_samp(scr_increase_std) / sqrt(count(scr_increase_std)) AS se_valid
    FROM scr_aggregated GROUP BY ALL
)
SELECT session, aggregated_marker, n, if(n = n_valid, mean_valid, NULL) AS mean, if(n = n_valid, se_valid, NULL) AS se,
    mean - se AS low, mean + se AS high, n_valid, mean_valid, se_valid
FROM groups
