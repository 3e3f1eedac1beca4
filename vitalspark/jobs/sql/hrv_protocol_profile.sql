-- uses: hrv_label_profile
WITH starts AS (
    SELECT regexp_replace(marker_name, ' start', '') AS marker_name,
        row_number() OVER (ORDER BY session NULLS LAST, id, marker) AS appearance
    FROM task_markers WHERE contains(task_markers.marker_name, 'start')
), levels AS (
    SELECT marker_name, row_number() OVER (ORDER BY min(appearance)) AS level FROM starts GROUP BY marker_name
)
SELECT measure, session, marker_name, level, row_number() OVER (PARTITION BY measure, session ORDER BY level) AS position,
    n, mean, se, low, high, n_valid, mean_valid, se_valid
FROM hrv_label_profile JOIN levels USING (marker_name) WHERE n >= 2
