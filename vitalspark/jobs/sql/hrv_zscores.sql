-- uses: reported_metrics
SELECT id, session, marker, rmssd,
    (rmssd - avg(rmssd) OVER ()) / nullif(stddev_samp(rmssd) OVER (), 0) AS z_all,
    (rmssd - avg(rmssd) OVER person) / nullif(stddev_samp(rmssd) OVER person, 0) AS z_id,
    (rmssd - avg(rmssd) OVER recording) / nullif(stddev_samp(rmssd) OVER recording, 0) AS z_recording,
    coalesce(abs(z_all) < 3, false) AS kept
FROM reported_metrics WINDOW person AS (PARTITION BY id), recording AS (PARTITION BY id, session)
