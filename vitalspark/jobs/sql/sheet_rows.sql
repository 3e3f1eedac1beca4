WITH cells AS (
    SELECT sheet, row_no, nullif(trim(id, ' '), '') AS id, upper(nullif(trim(session, ' '), '')) AS session,
        nullif(trim(time, ' '), '') AS typed_time, nullif(trim(marker, ' '), '') AS marker_name,
        try_cast(string_split(time, ':') AS INT[]) AS clock
    FROM (SELECT 'aap_sheet' AS sheet, * FROM aap_sheet UNION ALL SELECT 'puzzle_sheet', * FROM puzzle_sheet)
)
SELECT * EXCLUDE (clock),
    CASE WHEN regexp_full_match(typed_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND clock[2] < 60 AND clock[3] < 60
        THEN clock[1] * 3600 + clock[2] * 60 + clock[3] END AS seconds
FROM cells
