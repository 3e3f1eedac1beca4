-- uses: analysed_segments
WITH readings AS (
    SELECT metric, value, 30 AS bins
    FROM analysed_segments UNPIVOT (value FOR metric IN (rmssd, hf_abs, lf_abs, hf_percent, meanhr, sdnn, recordingtime_s))
    UNION ALL
    SELECT 'log_hf_abs', ln(hf_abs), 60 FROM hrv_from_reports WHERE hf_abs > 0
), binned AS (
    SELECT *, min(value) OVER (PARTITION BY metric) AS low, max(value) OVER (PARTITION BY metric) - low AS extent,
        if(extent = 0, 1, least(bins, 1 + floor(bins * (value - low) / extent + 1e-9)))::INT AS bin
    FROM readings
)
SELECT metric, bin, low + (bin - 1) * extent / bins AS bin_low, low + bin * extent / bins AS bin_high, count(*) AS n
FROM binned GROUP BY ALL
