-- uses: split_beats_by_marker
SELECT id, session, marker, marker_name, count(*) AS n_beats,
    sqrt(avg(step * step)) AS rmssd, 60000 / nullif(avg(ibi), 0) AS meanhr
FROM (SELECT *, ibi - lag(ibi) OVER (PARTITION BY id, session, marker ORDER BY seq) AS step FROM split_beats_by_marker)
GROUP BY ALL
