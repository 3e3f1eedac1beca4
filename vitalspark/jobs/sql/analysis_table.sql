-- uses: covariates, analysed_segments
SELECT id, session AS task, marker AS trial, covariates.* EXCLUDE (id), meanhr, rmssd
FROM covariates JOIN analysed_segments USING (id)
WHERE session = 'AAP' AND marker IN (1, 3, 5, 7, 9, 11, 13, 15, 17) OR session = 'PUZZLE' AND marker IN (1, 3, 5, 7, 9)
