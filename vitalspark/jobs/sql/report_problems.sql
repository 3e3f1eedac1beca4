-- uses: report_lines
SELECT file_name, metric, min(seq) AS first_seq, max(seq) AS last_seq, 'repeated_metric' AS problem
FROM report_lines
WHERE used AND metric IN ('rmssd', 'meanhr', 'sdnn', 'recordingtime_s', 'lf_abs', 'hf_abs', 'hf_percent')
GROUP BY file_name, metric HAVING count(*) > 1
UNION
SELECT file_name, NULL, NULL, NULL, 'ignored_file' FROM report_lines WHERE NOT used
