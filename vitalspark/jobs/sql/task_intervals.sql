WITH paired AS (
    SELECT *, regexp_replace(marker_name, ' start', '') AS task,
        lead(time) OVER recording AS end_s, lead(marker_name) OVER recording AS next_name
    FROM task_markers WHERE time IS NOT NULL AND session IS NOT NULL
    WINDOW recording AS (PARTITION BY id, session ORDER BY time, marker)
)
SELECT id, session, marker, task AS marker_name, time AS start_s, end_s, end_s::BIGINT - time AS duration_s,
    coalesce(next_name = task || ' end', false) AS closed
FROM paired WHERE contains(marker_name, 'start')
