-- uses: split_beats_by_marker
WITH steps AS (
    SELECT *, ibi - lag(ibi) OVER segment AS step_in, lead(ibi) OVER segment - ibi AS step_out
    FROM split_beats_by_marker WINDOW segment AS (PARTITION BY id, session, marker ORDER BY seq)
), limits AS (
    SELECT id, session, marker, median(ibi) AS middle,
        (quantile_cont(step_in, 0.75) - quantile_cont(step_in, 0.25)) / 2 AS deviation
    FROM steps GROUP BY ALL
)
SELECT id, session, seq, marker, ibi, (3.32 * deviation + (middle - 2.9 * deviation) / 3) / 2 AS criterion,
    coalesce(abs(ibi - middle) > criterion AND (abs(step_in) > criterion OR abs(step_out) > criterion), false) AS is_artifact
FROM steps JOIN limits USING (id, session, marker)
