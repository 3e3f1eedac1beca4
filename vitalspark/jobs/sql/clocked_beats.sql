SELECT *, sum(ibi) OVER (PARTITION BY id, session ORDER BY seq) / 1000 AS moment, round_even(moment, 0)::BIGINT AS time
FROM (SELECT DISTINCT id, session, seq, ibi FROM beat_intervals WHERE isfinite(ibi))
