-- uses: baseline_values, baseline_correlations
WITH points AS (
    SELECT variable_x, variable_y, x.id, x.value AS x, y.value AS y,
        count(*) OVER (PARTITION BY variable_x, variable_y, x.value) AS t,
        count(*) OVER (PARTITION BY variable_x, variable_y, y.value) AS u
    FROM baseline_correlations
    JOIN baseline_values AS x ON x.variable = variable_x
    JOIN baseline_values AS y ON y.variable = variable_y AND y.id = x.id
), counts AS (
    SELECT variable_x, variable_y,
        count(*) FILTER (sign(a.x - b.x) * sign(a.y - b.y) > 0) AS concordant,
        count(*) FILTER (sign(a.x - b.x) * sign(a.y - b.y) < 0) AS discordant,
        count(*) FILTER (a.x <> b.x) * count(*) FILTER (a.y <> b.y) AS untied
    FROM points AS a JOIN points AS b USING (variable_x, variable_y) WHERE a.id < b.id GROUP BY ALL
), variances AS (
    -- A sum over the groups of t ties is a sum over the rows, with one factor t fewer.
    SELECT variable_x, variable_y, count(*) AS m,
        (m * (m - 1) * (2 * m + 5) - sum((t - 1) * (2 * t + 5)) - sum((u - 1) * (2 * u + 5))) / 18
        + sum((t - 1) * (t - 2)) * sum((u - 1) * (u - 2)) / (9 * m * (m - 1) * greatest(m - 2, 1))
        + sum(t - 1) * sum(u - 1) / (2 * m * (m - 1)) AS variance
    FROM points GROUP BY variable_x, variable_y
), tests AS (
    SELECT variable_x, variable_y, (concordant - discordant) / sqrt(untied) AS tau,
        (concordant - discordant) / sqrt(variance) AS z, greatest(least(z * z / 2, 50), 1e-300) AS h,
        -- The series of the error function.
        1 - list_sum(list_transform(range(200), lambda k: exp((k + 0.5) * ln(h) - h - lgamma(k + 1.5)))) AS p_value
    FROM counts JOIN variances USING (variable_x, variable_y) WHERE untied > 0
), adjusted AS (
    SELECT *, least(1, min(scaled) OVER (ORDER BY p_value DESC)) AS p_adjusted
    FROM (SELECT *, p_value / cume_dist() OVER (ORDER BY p_value) AS scaled FROM tests)
)
SELECT variable_x, variable_y, n, coalesce(concordant, 0) AS concordant, coalesce(discordant, 0) AS discordant,
    tau, z, p_value, p_adjusted
FROM baseline_correlations LEFT JOIN counts USING (variable_x, variable_y) LEFT JOIN adjusted USING (variable_x, variable_y)
