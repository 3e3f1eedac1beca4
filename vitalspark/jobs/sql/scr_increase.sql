-- uses: skin_rises
SELECT id, session, marker_name, count(*) AS n_markers, avg(pos_change) AS scr_increase FROM skin_rises GROUP BY ALL
