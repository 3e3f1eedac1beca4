-- uses: label_skin_samples
SELECT marker_name, row_number() OVER (ORDER BY id, session, seq)::INT AS level,
    id AS first_id, session AS first_session, seq AS first_seq
FROM (FROM label_skin_samples QUALIFY row_number() OVER (PARTITION BY marker_name ORDER BY id, session, seq) = 1)
