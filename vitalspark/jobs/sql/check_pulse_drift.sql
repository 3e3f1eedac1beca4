-- uses: distinct_samples
WITH blocks AS (
    SELECT id, session, seq >> 1 AS block, avg(value) AS value FROM distinct_samples WHERE channel = 'pulse' GROUP BY ALL
)
SELECT id, session, block AS seq, block / 128 AS time, value,
    avg(value) OVER (PARTITION BY id, session ORDER BY block RANGE BETWEEN 63 PRECEDING AND 64 FOLLOWING) AS rolmean,
    value - rolmean AS corrected
FROM blocks
