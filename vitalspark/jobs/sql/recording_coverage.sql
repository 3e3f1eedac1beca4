-- uses: corrected_rows, reported_metrics
WITH items AS (
    SELECT 'pulse' AS source, id, session, seq FROM pulse_samples
    UNION SELECT 'skin', id, session, seq FROM skin_samples
    UNION SELECT 'beats', id, session, seq FROM beat_intervals
    UNION SELECT 'corrected', id, session, marker FROM corrected_rows
    UNION SELECT 'reports', id, session, marker FROM reported_metrics
    UNION SELECT 'markers', id, session, marker FROM task_markers WHERE session IS NOT NULL
)
SELECT id, session,
    count(*) FILTER (source = 'pulse') AS n_pulse,
    count(*) FILTER (source = 'skin') AS n_skin,
    count(*) FILTER (source = 'beats') AS n_beats,
    count(*) FILTER (source = 'corrected') AS n_corrected_files,
    count(*) FILTER (source = 'reports') AS n_report_files,
    count(*) FILTER (source = 'markers') AS n_markers
FROM items GROUP BY id, session
