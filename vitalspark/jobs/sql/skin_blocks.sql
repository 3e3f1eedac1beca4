-- uses: distinct_samples
SELECT id, session, block AS seq, block / 32 AS time, avg(value) AS value, count(*)::INT AS n_samples
FROM (SELECT id, session, seq >> 3 AS block, value FROM distinct_samples WHERE channel = 'skin')
GROUP BY id, session, block
