-- uses: downsample_skin, label_skin_samples
WITH steps AS (
    SELECT *, coalesce(lag(seq) OVER recording = seq - 1 AND value - lag(value) OVER recording > 1e-9, false) AS rises
    FROM downsample_skin WINDOW recording AS (PARTITION BY id, session ORDER BY seq)
), stretches AS (
    SELECT *, count(*) FILTER (NOT rises) OVER (PARTITION BY id, session ORDER BY seq) AS stretch FROM steps
), responses AS (
    SELECT id, session, min(seq) AS seq, min(time) AS onset_time, max(time) - min(time) AS rise_s,
        max(value) - min(value) AS amplitude
    FROM stretches GROUP BY id, session, stretch HAVING amplitude >= 0.01
)
SELECT id, session, seq AS onset_seq, onset_time, rise_s, amplitude, marker, label_skin_samples.marker_name,
    onset_time - task_markers.time AS latency_s
FROM responses LEFT JOIN label_skin_samples USING (id, session, seq) LEFT JOIN task_markers USING (id, session, marker)
