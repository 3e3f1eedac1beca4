-- uses: reported_metrics
SELECT id, session, marker, regexp_replace(marker_name, ' start', '') AS marker_name,
    reported_metrics.* EXCLUDE (id, session, marker)
FROM reported_metrics LEFT JOIN task_markers USING (id, session, marker)
