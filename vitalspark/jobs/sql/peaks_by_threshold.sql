-- uses: correct_pulse_drift
WITH above AS (
    SELECT *, seq - row_number() OVER (PARTITION BY id, session, threshold ORDER BY seq) AS run
    FROM (SELECT *, unnest([1, 2, 4, 6, 8]) AS threshold FROM correct_pulse_drift)
    WHERE corrected - threshold >= 1e-9
), tops AS (
    SELECT * FROM above QUALIFY max(corrected) OVER (PARTITION BY id, session, threshold, run) - corrected < 1e-9
), peaks AS (
    SELECT * FROM tops QUALIFY seq = min(seq) OVER (PARTITION BY id, session, threshold, run)
)
SELECT *, row_number() OVER series - 1 AS peak_no, 1000 * (time - lag(time) OVER series) AS ibi
FROM peaks WINDOW series AS (PARTITION BY id, session, threshold ORDER BY seq)
