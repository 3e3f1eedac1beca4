-- uses: sheet_rows
WITH checked AS (
    SELECT sheet, row_no, unnest([
        CASE WHEN id IS NULL THEN 'no_id' END,
        CASE WHEN session IS NULL THEN 'no_session' END,
        CASE WHEN marker_name IS NULL THEN 'no_label' END,
        CASE WHEN seconds IS NULL THEN 'bad_time' END,
        CASE WHEN id || session || marker_name || seconds IS NOT NULL AND row_no > first_row THEN 'repeated' END
    ]) AS problem
    FROM (SELECT *, min(row_no) OVER (PARTITION BY sheet, id, session, marker_name, seconds) AS first_row FROM sheet_rows)
    WHERE coalesce(id, session, typed_time, marker_name) IS NOT NULL
)
SELECT * FROM checked WHERE problem IS NOT NULL
