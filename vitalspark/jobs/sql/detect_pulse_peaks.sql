-- uses: peaks_by_threshold
SELECT id, session, peak_no, seq, time, corrected FROM peaks_by_threshold WHERE threshold = 4
