-- uses: named_reported_metrics
SELECT * FROM named_reported_metrics
