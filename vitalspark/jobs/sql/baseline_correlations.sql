-- uses: baseline_values
WITH variables AS (
    SELECT unnest(range(9)) AS place, unnest([
        'trauma_sum', 'min_rt', 'mean_rt', 'alerting', 'orienting', 'executive', 'incong_acc', 'rmssd', 'meanhr'
    ]) AS variable
), found AS (
    SELECT x.variable AS variable_x, y.variable AS variable_y, count(*) AS n, nullif(corr(x.value, y.value), 'NaN') AS r
    FROM baseline_values AS x JOIN baseline_values AS y USING (id) GROUP BY ALL
)
SELECT variable_x, variable_y, coalesce(n, 0) AS n, r
FROM (SELECT x.variable AS variable_x, y.variable AS variable_y FROM variables AS x JOIN variables AS y ON x.place < y.place)
LEFT JOIN found USING (variable_x, variable_y)
