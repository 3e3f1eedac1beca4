-- uses: corrected_rows
SELECT * FROM corrected_rows QUALIFY count(*) OVER (PARTITION BY id, session, marker) >= 30
