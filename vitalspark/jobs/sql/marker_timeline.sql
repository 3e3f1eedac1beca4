SELECT *, regexp_replace(marker_name, ' start', '') AS task
FROM task_markers WHERE time IS NOT NULL
QUALIFY marker = max(marker) OVER (PARTITION BY id, session, time)
