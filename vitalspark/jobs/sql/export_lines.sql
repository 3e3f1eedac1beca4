-- uses: export_manifest
WITH files AS (
    SELECT path, regexp_split_to_array(content, '\r\n|\r|\n') AS lines
    FROM device_exports JOIN export_manifest USING (path)
    WHERE status = 'used'
), lines AS (
    SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
), split AS (
    SELECT *, CASE WHEN path LIKE 'tsv/%' THEN string_split(replace(line, ',', '.'), chr(9))
                   ELSE string_split(line, ',') END AS fields
    FROM lines WHERE line_no > 8 AND line <> ''
), parsed AS (
    SELECT *, [CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    THEN try_cast(field AS DOUBLE) END FOR field IN fields] AS numbers
    FROM split
)
SELECT path, line_no, line,
    CASE WHEN isfinite(numbers[1]) THEN numbers[1] END AS time,
    CASE WHEN isfinite(numbers[2]) THEN numbers[2] END AS value
FROM parsed
