-- uses: export_lines
SELECT path, line_no, line,
    CASE WHEN time IS NOT NULL THEN 'unreadable value'
         WHEN value IS NOT NULL THEN 'unreadable time'
         ELSE 'unreadable time and value' END AS reason
FROM export_lines WHERE time IS NULL OR value IS NULL
UNION ALL
SELECT path, NULL, NULL, CASE status WHEN 'ignored' THEN 'unrecognised path' ELSE 'superseded by a better file' END
FROM export_manifest WHERE status <> 'used'
