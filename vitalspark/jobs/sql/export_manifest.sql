WITH named AS (
    SELECT *,
        CASE WHEN regexp_full_match(path, '(csv|tsv)/[0-9]+[A-Z]_[A-Z]+_[A-Z]+\.txt')
               OR regexp_full_match(path, 'csv/[0-9]+[A-Z]_[A-Z]+_[A-Z]+_[0-9]\.txt')
            THEN string_split(path[5:-5], '_') END AS keys
    FROM device_exports
), ranked AS (
    SELECT *, CASE WHEN path LIKE 'tsv/%' THEN 0 WHEN len(keys) = 3 THEN 1 ELSE 2 END AS rank FROM named
)
SELECT path, keys[1] AS id, keys[2] AS session, keys[3] AS measurement, keys[4]::INT AS piece,
    CASE WHEN keys IS NULL THEN 'ignored'
         WHEN rank > min(rank) OVER (PARTITION BY keys[1:3]) THEN 'superseded'
         ELSE 'used' END AS status,
    strlen(content) AS n_bytes, modified_at
FROM ranked
