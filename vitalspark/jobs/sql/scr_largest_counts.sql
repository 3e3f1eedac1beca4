-- uses: scr_largest
SELECT nullif(regexp_extract(id, '[^0-9]'), '') AS role, session, largest_scr_increase, count(*) AS n_recordings
FROM scr_largest GROUP BY ALL
