-- uses: report_lines
WITH firsts AS (
    SELECT string_split(file_name, '_') AS keys, metric,
        first_value(value) OVER (PARTITION BY file_name, metric ORDER BY seq) AS value
    FROM report_lines WHERE used
)
SELECT keys[1] AS id, keys[2] AS session, keys[3]::BIGINT AS marker, count(*) AS n_lines,
    max(value) FILTER (metric = 'rmssd') AS rmssd,
    max(value) FILTER (metric = 'meanhr') AS meanhr,
    max(value) FILTER (metric = 'sdnn') AS sdnn,
    max(value) FILTER (metric = 'recordingtime_s') AS recordingtime_s,
    max(value) FILTER (metric = 'lf_abs') AS lf_abs,
    max(value) FILTER (metric = 'hf_abs') AS hf_abs,
    max(value) FILTER (metric = 'hf_percent') AS hf_percent
FROM firsts GROUP BY keys
