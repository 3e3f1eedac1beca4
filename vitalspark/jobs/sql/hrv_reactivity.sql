-- uses: hrv_summary
SELECT id, session, task.marker, task.marker_name, rest.marker AS baseline_marker,
    task.rmssd - rest.rmssd AS rmssd_reactivity, task.meanhr - rest.meanhr AS hr_reactivity,
    row_number() OVER (PARTITION BY id, session ORDER BY task.meanhr DESC NULLS LAST, task.marker)::INT AS hr_rank
FROM hrv_summary AS task
ASOF LEFT JOIN (FROM hrv_summary WHERE marker_name = 'Baseline') AS rest USING (id, session, marker)
