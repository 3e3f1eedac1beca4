-- uses: distinct_samples
WITH detrended AS (
    SELECT id, session, seq >> 1 AS block, value - avg(value) OVER (
        PARTITION BY id, session ORDER BY seq RANGE BETWEEN 127 PRECEDING AND 128 FOLLOWING
    ) AS corrected
    FROM distinct_samples WHERE channel = 'pulse'
)
SELECT id, session, block AS seq, block / 128 AS time, avg(corrected) AS corrected
FROM detrended GROUP BY id, session, block
