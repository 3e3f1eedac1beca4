-- uses: pack_beat_segments
WITH lines AS (
    SELECT id, session, marker, regr_slope(ibi, position) AS slope, regr_intercept(ibi, position) AS intercept
    FROM pack_beat_segments WHERE n_beats > 1 GROUP BY ALL
)
SELECT id, session, seq, marker, position, slope, coalesce(ibi - intercept - slope * position, 0) AS residual
FROM pack_beat_segments LEFT JOIN lines USING (id, session, marker)
