-- uses: analysis_table
SELECT measure, task, trial, count(*) AS n, avg(value) AS mean, stddev_samp(value) / sqrt(n) AS se,
    mean - se AS low, mean + se AS high
FROM analysis_table UNPIVOT (value FOR measure IN (rmssd, meanhr)) GROUP BY measure, task, trial
