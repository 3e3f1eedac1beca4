-- uses: export_lines
WITH ends AS (
    SELECT path, arg_max(time, line_no) FILTER (time IS NOT NULL) AS last_time FROM export_lines GROUP BY path
), shifts AS (
    SELECT *, coalesce(sum(last_time) OVER (
        PARTITION BY id, session, measurement ORDER BY piece ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS shift
    FROM ends JOIN export_manifest USING (path)
)
SELECT id, session, measurement,
    row_number() OVER (PARTITION BY id, session, measurement ORDER BY piece, line_no) - 1 AS seq,
    time + shift AS time, value
FROM export_lines JOIN shifts USING (path)
