-- uses: raw_segment_metrics
SELECT *, n_beats >= 30 AS long_enough FROM raw_segment_metrics
