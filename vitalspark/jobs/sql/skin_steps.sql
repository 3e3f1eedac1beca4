-- uses: label_skin_samples
SELECT *, value - lag(value) OVER (PARTITION BY id, session, marker ORDER BY seq) AS step FROM label_skin_samples
