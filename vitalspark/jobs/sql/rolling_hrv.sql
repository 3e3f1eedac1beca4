-- uses: clocked_beats
WITH steps AS (
    SELECT *, ibi - lag(ibi) OVER recording AS step, lag(moment) OVER recording AS earlier
    FROM clocked_beats WINDOW recording AS (PARTITION BY id, session ORDER BY seq)
), placed AS (
    SELECT *, 15 * (floor(moment / 15)::BIGINT - unnest([0, 1])) AS window_start_s FROM steps
)
SELECT id, session, window_start_s, count(*) AS n_beats, 60000 / nullif(avg(ibi), 0) AS meanhr,
    sqrt(avg(step * step) FILTER (earlier >= window_start_s AND earlier < window_start_s + 30)) AS rmssd
FROM placed WHERE window_start_s >= 0 GROUP BY id, session, window_start_s
