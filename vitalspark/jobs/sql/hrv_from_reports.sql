-- uses: named_reported_metrics
SELECT * EXCLUDE (n_lines) FROM named_reported_metrics
QUALIFY abs(rmssd - avg(rmssd) OVER ()) < 3 * stddev_samp(rmssd) OVER ()
