-- uses: clocked_beats
WITH matched AS (
    SELECT id, session, seq, time, ibi,
        last_value(marker IGNORE NULLS) OVER (PARTITION BY id, session ORDER BY seq, marker) AS marker
    FROM clocked_beats LEFT JOIN task_markers USING (id, session, time)
)
SELECT id, session, marker, seq, regexp_replace(marker_name, ' start', '') AS marker_name, matched.time, ibi
FROM matched JOIN task_markers USING (id, session, marker)
WHERE contains(task_markers.marker_name, 'start')
