-- uses: hrv_from_reports, report_lines
SELECT id, session, marker, marker_name, metric, first(value ORDER BY seq) AS value
FROM hrv_from_reports JOIN report_lines ON file_name = format('{}_{}_{}_hrvResults.txt', id, session, marker)
WHERE metric <> '' GROUP BY ALL
