-- uses: analysis_table
SELECT id, variable, value
FROM analysis_table UNPIVOT (
    value FOR variable IN (trauma_sum, min_rt, mean_rt, alerting, orienting, executive, incong_acc, rmssd, meanhr)
)
WHERE task = 'AAP' AND trial = 1
