-- uses: scr_increase
WITH groups AS (
    SELECT session, right(id, 1) AS role, marker_name, count(*) AS n, count(rise) AS n_valid, avg(rise) AS mean_valid,
        stddev_samp(rise) / sqrt(count(rise)) AS se_valid
    FROM (SELECT * RENAME (scr_increase AS rise) FROM scr_increase) GROUP BY ALL
)
SELECT session, role, marker_name, n, if(n = n_valid, mean_valid, NULL) AS mean, if(n = n_valid, se_valid, NULL) AS se,
    mean - se AS low, mean + se AS high, n_valid, mean_valid, se_valid
FROM groups
