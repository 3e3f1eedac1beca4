-- uses: compute_segment_metrics, hrv_from_reports
WITH sides AS (
    SELECT session, unnest(['rmssd', 'meanhr']) AS measure,
        unnest([ours.rmssd, ours.meanhr]) AS computed, unnest([theirs.rmssd, theirs.meanhr]) AS reported
    FROM compute_segment_metrics AS ours FULL JOIN hrv_from_reports AS theirs USING (id, session, marker)
)
SELECT session, measure, count(computed - reported) AS n_both,
    count(computed) FILTER (reported IS NULL) AS n_only_computed,
    count(reported) FILTER (computed IS NULL) AS n_only_reported,
    avg(computed - reported) AS mean_diff, stddev_samp(computed - reported) AS sd_diff,
    max(abs(computed - reported)) AS max_abs_diff, nullif(corr(computed, reported), 'NaN') AS r
FROM sides GROUP BY session, measure
