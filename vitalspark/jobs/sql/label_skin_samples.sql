-- uses: downsample_skin, marker_timeline
SELECT id, session, seq, downsample_skin.time, value, marker, task AS marker_name
FROM downsample_skin ASOF JOIN marker_timeline USING (id, session, time)
WHERE NOT contains(marker_timeline.marker_name, ' end')
