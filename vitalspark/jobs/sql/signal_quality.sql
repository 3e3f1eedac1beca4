-- uses: distinct_samples
WITH ordered AS (
    SELECT *,
        last_value(time IGNORE NULLS) OVER (recording ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
        row_number() OVER recording
            - row_number() OVER (PARTITION BY channel, id, session, value IS NULL ORDER BY seq) AS run
    FROM distinct_samples
    WINDOW recording AS (PARTITION BY channel, id, session ORDER BY seq)
), runs AS (
    SELECT *, count(*) FILTER (value IS NULL) OVER (PARTITION BY channel, id, session, run) AS dropout FROM ordered
)
SELECT channel, id, session, count(*) AS n_samples, sum(copies - 1)::BIGINT AS n_repeats,
    count(*) - count(value) AS n_missing, max(dropout) AS longest_dropout,
    count(*) FILTER (time <= earlier) AS n_clock_faults, min(value) AS min_value, max(value) AS max_value
FROM runs GROUP BY channel, id, session
