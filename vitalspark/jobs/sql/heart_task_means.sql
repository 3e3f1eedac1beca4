-- uses: hrv_from_reports
SELECT id, session, marker_name, count(*) AS n_segments, avg(rmssd) AS rmssd, avg(meanhr) AS meanhr
FROM hrv_from_reports WHERE marker_name IS NOT NULL GROUP BY ALL
