SELECT channel, id, session, seq, count(*) AS copies,
    max(time) FILTER (isfinite(time)) AS time, max(value) FILTER (isfinite(value)) AS value
FROM (SELECT 'pulse' AS channel, * FROM pulse_samples UNION ALL SELECT 'skin', * FROM skin_samples)
GROUP BY channel, id, session, seq
