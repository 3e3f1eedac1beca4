-- uses: clocked_beats, upsert_markers
WITH timeline AS (
    SELECT * FROM upsert_markers WHERE time IS NOT NULL QUALIFY marker = max(marker) OVER (PARTITION BY id, session, time)
), steps AS (
    SELECT *, ibi - lag(ibi) OVER (PARTITION BY id, session, marker ORDER BY seq) AS step
    FROM clocked_beats ASOF JOIN timeline USING (id, session, time)
    WHERE contains(marker_name, 'start')
), segments AS (
    SELECT id, session, marker, sqrt(avg(step * step)) AS rmssd, 60000 / nullif(avg(ibi), 0) AS meanhr,
        regexp_replace(min(marker_name), ' start', '') AS marker_name, min(origin) <> 'kept' AS recoded
    FROM steps GROUP BY id, session, marker HAVING count(*) >= 30
)
SELECT * FROM segments QUALIFY abs(rmssd - avg(rmssd) OVER ()) < 3 * stddev_samp(rmssd) OVER ()
