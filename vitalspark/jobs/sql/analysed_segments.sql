-- uses: hrv_from_reports
SELECT * FROM hrv_from_reports QUALIFY (rmssd - avg(rmssd) OVER ()) / nullif(stddev_samp(rmssd) OVER (), 0) < 3
