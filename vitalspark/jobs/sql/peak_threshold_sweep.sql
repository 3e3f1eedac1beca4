-- uses: peaks_by_threshold
WITH trials AS (
    SELECT *, unnest([1, 2, 4, 6, 8]) AS threshold FROM (SELECT DISTINCT id, session FROM pulse_samples)
), steps AS (
    SELECT *, ibi - lag(ibi) OVER (PARTITION BY id, session, threshold ORDER BY seq) AS step FROM peaks_by_threshold
)
SELECT id, session, threshold, count(seq) AS n_peaks, 60000 / avg(ibi) AS meanhr, sqrt(avg(step * step)) AS rmssd
FROM trials LEFT JOIN steps USING (id, session, threshold) GROUP BY id, session, threshold
