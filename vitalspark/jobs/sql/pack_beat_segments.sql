-- uses: split_beats_by_marker
SELECT id, session, marker, row_number() OVER (segment ORDER BY seq) - 1 AS position, marker_name,
    count(*) OVER segment AS n_beats, seq, ibi
FROM split_beats_by_marker WINDOW segment AS (PARTITION BY id, session, marker)
