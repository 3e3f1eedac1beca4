-- uses: scr_increase, marker_levels
SELECT id, session, first(marker_name ORDER BY rises.scr_increase DESC NULLS LAST, level) AS largest_scr_increase
FROM scr_increase AS rises JOIN marker_levels USING (marker_name) GROUP BY id, session
