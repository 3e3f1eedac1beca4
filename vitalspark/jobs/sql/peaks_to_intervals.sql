-- uses: peaks_by_threshold
SELECT id, session, peak_no - 1 AS seq, time AS peak_time, ibi FROM peaks_by_threshold WHERE threshold = 4 AND peak_no > 0
