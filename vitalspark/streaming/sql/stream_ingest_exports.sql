-- uses: ingest_recordings
SELECT id, session, measurement, count(*) AS n_samples, count(*) - count(value) AS n_missing,
    arg_max(time, seq) FILTER (time IS NOT NULL) AS last_time, avg(value) AS mean_value
FROM ingest_recordings GROUP BY id, session, measurement
