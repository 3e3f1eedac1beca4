-- uses: analysed_segments
SELECT session, marker_name, count(*) AS n_segments, count(DISTINCT id) AS n_ids FROM analysed_segments GROUP BY ALL
