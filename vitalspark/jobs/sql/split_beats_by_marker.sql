-- uses: clocked_beats, marker_timeline
SELECT id, session, seq, marker, task AS marker_name, clocked_beats.time, ibi
FROM clocked_beats ASOF JOIN marker_timeline USING (id, session, time)
WHERE contains(marker_timeline.marker_name, 'start')
