-- uses: split_beats_by_marker
WITH RECURSIVE beats AS (
    SELECT id, session, marker, row_number() OVER ahead AS place, list(ibi) OVER ahead AS ibis, list(seq) OVER ahead AS seqs,
        quantile_cont(ibi, 0.5) OVER (PARTITION BY id, session, marker) AS typical
    FROM split_beats_by_marker WHERE ibi > 0
    WINDOW ahead AS (PARTITION BY id, session, marker ORDER BY seq ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), choices AS MATERIALIZED (
    SELECT id, session, marker, place, n_old, n_new, seqs[1] AS first_seq, seqs[n_old] AS last_seq,
        list_sum(ibis[:n_old]) / n_new AS ibi, n_new * pow(ibi / typical - 1, 2) + 0.05 * (n_old + n_new - 2) AS cost
    FROM beats, range(1, 4) AS olds(n_old), range(1, 4) AS news(n_new) WHERE n_old <= len(ibis)
), from_the_end AS (
    -- rest[k] is the least cost of all that is left after a group of k intervals from this place.
    SELECT id, session, marker, max(place) AS place, [0::DOUBLE] AS rest FROM beats GROUP BY ALL
    UNION ALL
    SELECT id, session, marker, place - 1, list_prepend(min(cost + rest[n_old]), any_value(rest)[:2])
    FROM from_the_end JOIN choices USING (id, session, marker, place) GROUP BY id, session, marker, place
), best AS MATERIALIZED (
    SELECT DISTINCT ON (id, session, marker, place) * FROM choices JOIN from_the_end USING (id, session, marker, place)
    QUALIFY cost + rest[n_old] <= min(cost + rest[n_old]) OVER (PARTITION BY id, session, marker, place) + 1e-9
    ORDER BY n_old, n_new
), starts AS (
    SELECT id, session, marker, place FROM best WHERE place = 1
    UNION ALL
    SELECT id, session, marker, place + n_old FROM starts JOIN best USING (id, session, marker, place)
)
SELECT id, session, marker, row_number() OVER (PARTITION BY id, session, marker ORDER BY place) - 1 AS beat_no,
    ibi, first_seq, last_seq,
    CASE WHEN n_new > n_old THEN 'split' WHEN n_new < n_old THEN 'merged' WHEN n_new = 1 THEN 'kept' ELSE 'retimed' END AS action
FROM (SELECT *, unnest(range(n_new)) FROM starts JOIN best USING (id, session, marker, place))
