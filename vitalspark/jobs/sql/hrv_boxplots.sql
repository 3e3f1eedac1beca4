-- uses: hrv_from_reports
WITH readings AS (
    SELECT metric, value FROM hrv_from_reports UNPIVOT (value FOR metric IN (rmssd, hf_abs, hf_percent))
), boxes AS (
    SELECT metric, count(*) AS n, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM readings GROUP BY metric
), fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM readings JOIN boxes USING (metric)
)
SELECT metric, n, q1, median, q3, min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
