-- uses: convert_filter_segments
SELECT id, session, marker, count(ibi) AS n_beats, sqrt(avg(step * step)) AS rmssd,
    60000 / nullif(avg(ibi), 0) AS meanhr, stddev_samp(ibi) AS sdnn, sum(ibi) / 1000 AS recordingtime_s
FROM (SELECT *, ibi - lag(ibi) OVER (PARTITION BY id, session, marker ORDER BY seq) AS step FROM convert_filter_segments)
GROUP BY ALL
