-- uses: convert_filter_segments
WITH pairs AS (
    SELECT *, lag(ibi) OVER (PARTITION BY id, session, marker ORDER BY seq) AS earlier FROM convert_filter_segments
), plot AS (
    SELECT id, session, marker, count(ibi - earlier) AS n_pairs, 100 * avg((abs(ibi - earlier) > 50)::DOUBLE) AS pnn50,
        stddev_samp(ibi - earlier) / sqrt(2) AS sd1, stddev_samp(ibi + earlier) / sqrt(2) AS sd2
    FROM pairs GROUP BY ALL
), walk AS (
    SELECT id, session, marker, row_number() OVER segment - 1 AS x, sum(ibi) OVER segment AS y
    FROM convert_filter_segments WHERE ibi IS NOT NULL WINDOW segment AS (PARTITION BY id, session, marker ORDER BY seq)
), residuals AS (
    SELECT id, session, marker, size, y - avg(y) OVER box - regr_slope(y, x) OVER box * (x - avg(x) OVER box) AS residual
    FROM walk, range(4, 17) sizes(size)
    WINDOW box AS (PARTITION BY id, session, marker, size, x // size) QUALIFY count(*) OVER box = size
), fluctuations AS (
    SELECT id, session, marker, size, sqrt(avg(residual * residual)) AS fluctuation FROM residuals GROUP BY ALL
), exponents AS (
    SELECT id, session, marker, regr_slope(ln(fluctuation), ln(size)) AS alpha1
    FROM fluctuations WHERE fluctuation > 1e-3 GROUP BY ALL HAVING count(*) > 1
)
SELECT * FROM plot LEFT JOIN exponents USING (id, session, marker)
