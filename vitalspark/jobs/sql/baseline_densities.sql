-- uses: baseline_values
WITH shapes AS (
    SELECT variable, min(value) AS low, max(value) AS high, 0.9 * pow(count(*), -0.2) * least(
        stddev_samp(value), nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0) / 1.34
    ) AS bandwidth
    FROM baseline_values GROUP BY variable HAVING low < high
), grid AS (
    SELECT *, low + point * (high - low) / 511 AS x FROM (SELECT *, unnest(range(512))::INT AS point FROM shapes)
)
SELECT variable, point, x, avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density, bandwidth
FROM grid JOIN baseline_values USING (variable) GROUP BY ALL
