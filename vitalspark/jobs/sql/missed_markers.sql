-- uses: clocked_beats
SELECT id, session, marker, task_markers.time, marker_name,
    min(clocked_beats.time) FILTER (clocked_beats.time > task_markers.time) AS next_beat_s
FROM task_markers JOIN clocked_beats USING (id, session)
GROUP BY ALL HAVING NOT bool_or(clocked_beats.time = task_markers.time)
