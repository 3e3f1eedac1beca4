-- uses: hrv_time_domain
SELECT id, session, marker, rmssd, meanhr, regexp_replace(marker_name, ' start', '') AS marker_name
FROM hrv_time_domain LEFT JOIN task_markers USING (id, session, marker)
QUALIFY abs(rmssd - avg(rmssd) OVER ()) < 3 * stddev_samp(rmssd) OVER ()
