-- uses: peaks_to_intervals
SELECT * FROM peaks_to_intervals
