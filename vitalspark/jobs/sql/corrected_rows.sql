WITH named AS (
    SELECT *, string_split(file_name[:-9], '_') AS keys FROM corrected_beats
    WHERE regexp_full_match(file_name, 'IBI_artifactCorrected_ibi_[0-9]+[A-Z]_[A-Z]+_[1-9][0-9]{0,8}\.txt\.csv')
)
SELECT keys[4] AS id, keys[5] AS session, try_cast(keys[6] AS BIGINT) AS marker, seq,
    CASE WHEN isfinite(ibi) THEN ibi END AS ibi
FROM named
