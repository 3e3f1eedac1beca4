-- uses: skin_steps
SELECT id, session, marker, marker_name, count(step) AS n_diffs, avg(if(step < 0, 0, step)) AS pos_change
FROM skin_steps GROUP BY ALL
