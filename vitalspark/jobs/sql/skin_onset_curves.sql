-- uses: label_skin_samples
WITH steps AS (
    SELECT id, session, marker, samples.marker_name, floor((samples.time - task_markers.time) / 0.25) / 4 AS offset_s,
        avg(value) AS level
    FROM label_skin_samples samples JOIN task_markers USING (id, session, marker)
    WHERE samples.time - task_markers.time < 10 GROUP BY ALL
), changes AS (
    SELECT *, level - max(if(offset_s = 0, level, NULL)) OVER (PARTITION BY id, session, marker) AS change FROM steps
), people AS (
    SELECT id, session, marker_name, offset_s, avg(change) AS change FROM changes WHERE change IS NOT NULL GROUP BY ALL
)
SELECT session, marker_name, offset_s, count(*) AS n_ids, avg(change) AS mean_change,
    stddev_samp(change) / sqrt(count(*)) AS se
FROM people GROUP BY ALL
