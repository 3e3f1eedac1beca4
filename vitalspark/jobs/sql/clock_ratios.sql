WITH readable AS (
    SELECT row_no, trim(id, ' ') AS id,
        try_cast(string_split(device_length, ':') AS INT[]) AS device,
        try_cast(string_split(sound_file_length, ':') AS INT[]) AS sound
    FROM duration_sheet
    WHERE regexp_full_match(device_length, ' *[0-9]{1,2}:[0-9]{1,2} *')
      AND regexp_full_match(sound_file_length, ' *[0-9]{1,2}:[0-9]{1,2} *')
)
SELECT id, device[1] * 60 + device[2] AS device_s, sound[1] * 60 + sound[2] AS sound_s,
    device_s::DOUBLE / sound_s AS ratio
FROM readable
WHERE id <> '' AND list_max(device || sound) < 60 AND list_max(sound) > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
