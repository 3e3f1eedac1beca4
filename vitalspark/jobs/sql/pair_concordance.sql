-- uses: heart_task_means
WITH means AS (
    SELECT id[:-2] AS pair, id[-1] AS role, * FROM heart_task_means UNPIVOT (value FOR measure IN (rmssd, meanhr))
)
SELECT session, marker_name, measure, count(*) AS n_pairs, avg(s.value) AS mean_s, avg(m.value) AS mean_m,
    if(n_pairs >= 3, nullif(corr(s.value, m.value), 'NaN'), NULL) AS r
FROM means AS s JOIN means AS m USING (pair, session, marker_name, measure)
WHERE s.role = 'S' AND m.role = 'M' GROUP BY session, marker_name, measure
