-- uses: analysis_table
SELECT id, task, trauma_sum, age, sex, count(*) AS n_trials,
    if(count(rmssd) = count(*), avg(rmssd), NULL) AS avg_rmssd, if(count(meanhr) = count(*), avg(meanhr), NULL) AS avg_hr
FROM analysis_table WHERE trauma_sum IS NOT NULL GROUP BY ALL
