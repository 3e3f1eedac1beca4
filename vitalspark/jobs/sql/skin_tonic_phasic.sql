-- uses: downsample_skin, label_skin_samples
WITH levels AS (
    SELECT id, session, seq,
        median(value) OVER (PARTITION BY id, session ORDER BY seq RANGE BETWEEN 128 PRECEDING AND 128 FOLLOWING) AS tonic
    FROM downsample_skin WHERE value IS NOT NULL
)
SELECT id, session, marker, marker_name, count(value) AS n_samples, avg(tonic) AS tonic_level,
    CASE WHEN count(value) > 1 THEN regr_slope(tonic, time) END AS tonic_slope,
    sum(CASE WHEN value < tonic THEN 0 ELSE value - tonic END) / 32 AS phasic_area
FROM label_skin_samples LEFT JOIN levels USING (id, session, seq)
GROUP BY ALL
