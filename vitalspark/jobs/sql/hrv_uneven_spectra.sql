-- uses: convert_filter_segments
WITH beats AS (
    SELECT id, session, marker, sum(ibi) OVER (segment ORDER BY seq) / 1000 AS t, ibi - avg(ibi) OVER segment AS y
    FROM convert_filter_segments WHERE ibi > 0 WINDOW segment AS (PARTITION BY id, session, marker)
), frequencies AS (
    SELECT id, session, marker, seconds, 0.01 / fineness AS width,
        (unnest(range(40 * fineness)) + 0.5) * 0.01 / fineness AS f
    FROM (
        SELECT id, session, marker, max(t) AS seconds, ceil(max(t) / 100)::BIGINT AS fineness
        FROM beats GROUP BY ALL HAVING count(*) >= 4
    )
), products AS (
    SELECT id, session, marker, f, any_value(width * seconds) / count(*) AS scale,
        sum(c * c) AS cc, sum(c * s) AS cs, sum(s * s) AS ss, sum(y * c) AS yc, sum(y * s) AS ys
    FROM (
        SELECT *, cos(2 * pi() * f * t) AS c, sin(2 * pi() * f * t) AS s
        FROM beats JOIN frequencies USING (id, session, marker)
    )
    GROUP BY ALL
), bands AS (
    SELECT id, session, marker, sum(power) FILTER (f BETWEEN 0.04 AND 0.15) AS lf_abs,
        sum(power) FILTER (f > 0.15) AS hf_abs, sum(power) AS total
    FROM (SELECT *, scale * (ss * yc * yc - 2 * cs * yc * ys + cc * ys * ys) / (cc * ss - cs * cs) AS power FROM products)
    GROUP BY ALL
)
SELECT id, session, marker, n_beats, lf_abs, hf_abs, CASE WHEN total >= 1e-9 THEN 100 * hf_abs / total END AS hf_percent
FROM (SELECT id, session, marker, count(*) FILTER (ibi > 0) AS n_beats FROM convert_filter_segments GROUP BY ALL)
LEFT JOIN bands USING (id, session, marker)
