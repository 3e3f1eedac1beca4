-- uses: clean_markers
SELECT id, session, marker, time, marker_name, 'kept' AS origin
FROM task_markers AS stored
WHERE NOT EXISTS (FROM clean_markers WHERE id = stored.id AND session IS NOT DISTINCT FROM stored.session)
UNION ALL
SELECT *, CASE WHEN EXISTS (FROM task_markers WHERE id = coded.id AND session IS NOT DISTINCT FROM coded.session)
               THEN 'replaced' ELSE 'added' END
FROM clean_markers AS coded
