-- uses: hrv_from_reports
WITH metrics AS (
    SELECT unnest(['rmssd', 'meanhr', 'sdnn', 'recordingtime_s', 'lf_abs', 'hf_abs', 'hf_percent']) AS metric,
        unnest(range(7)) AS place
), ranks AS (
    SELECT id, session, marker, metric,
        rank() OVER (PARTITION BY metric ORDER BY value) + (count(*) OVER (PARTITION BY metric, value) - 1) / 2 AS rank
    FROM hrv_from_reports UNPIVOT (value FOR metric IN (rmssd, meanhr, sdnn, recordingtime_s, lf_abs, hf_abs, hf_percent))
), found AS (
    SELECT x.metric AS metric_x, y.metric AS metric_y, count(*) AS n, nullif(corr(x.rank, y.rank), 'NaN') AS r
    FROM ranks AS x JOIN ranks AS y USING (id, session, marker) GROUP BY ALL
)
SELECT metric_x, metric_y, coalesce(n, 0) AS n, r
FROM (SELECT x.metric AS metric_x, y.metric AS metric_y FROM metrics AS x JOIN metrics AS y ON x.place < y.place)
LEFT JOIN found USING (metric_x, metric_y)
