-- uses: raw_segment_metrics
SELECT id, session, marker, rmssd, meanhr, marker_name FROM raw_segment_metrics WHERE n_beats >= 30
QUALIFY abs(rmssd - avg(rmssd) OVER ()) < 3 * stddev_samp(rmssd) OVER ()
