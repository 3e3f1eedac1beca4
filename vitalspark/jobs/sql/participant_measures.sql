-- uses: analysis_table
SELECT * EXCLUDE (measure, task, trial, value), measure, task, trial, value
FROM analysis_table UNPIVOT (value FOR measure IN (rmssd, meanhr))
