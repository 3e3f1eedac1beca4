-- uses: distinct_samples
SELECT id, session, seq, filled AS value, value IS NULL AND filled IS NOT NULL AS was_filled
FROM (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY id, session ORDER BY seq) AS filled
    FROM distinct_samples WHERE channel = 'skin'
)
