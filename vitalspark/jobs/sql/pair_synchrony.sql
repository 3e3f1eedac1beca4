-- uses: clocked_beats
WITH seconds AS (
    SELECT id[:-2] AS pair, id[-1] AS role, session, time, 60000 / avg(ibi) AS rate
    FROM clocked_beats WHERE regexp_full_match(id, '[0-9]+[SM]') AND ibi BETWEEN 300 AND 2000 GROUP BY ALL
)
SELECT s.pair, s.session, lag_s, count(*) AS n_seconds,
    if(min(s.rate) < max(s.rate) AND min(m.rate) < max(m.rate), corr(s.rate, m.rate), NULL) AS r
FROM seconds s, range(-5, 6) lags(lag_s), seconds m
WHERE s.role = 'S' AND m.role = 'M' AND s.pair = m.pair AND s.session = m.session AND m.time = s.time + lag_s
GROUP BY ALL
