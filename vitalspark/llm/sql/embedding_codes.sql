WITH RECURSIVE vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector, len(embedding) // 4 AS width
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), parts AS (
    SELECT vec_id, label, place, vector[place * width + 1 : (place + 1) * width] AS part FROM vectors, range(4) AS places(place)
), codebooks AS (
    SELECT 0 AS pass, place, row_number() OVER (PARTITION BY place ORDER BY vec_id) - 1 AS number, part AS entry
    FROM parts QUALIFY number < 256
    UNION ALL (
        WITH nearest AS (
            SELECT vec_id, place, part,
                first(number ORDER BY list_inner_product(entry, entry) - 2 * list_inner_product(part, entry), number) AS number
            FROM parts JOIN codebooks USING (place) WHERE pass < 4 GROUP BY vec_id, place, part
        ), means AS (
            SELECT place, number, axis, floor(sum(x) / count(*)) AS mean
            FROM (SELECT place, number, generate_subscripts(part, 1) AS axis, unnest(part) AS x FROM nearest) GROUP BY ALL
        ), moved AS (
            SELECT place, number, list(mean ORDER BY axis) AS centre FROM means GROUP BY ALL
        )
        SELECT pass + 1, place, number, coalesce(centre, entry)
        FROM codebooks LEFT JOIN moved USING (place, number) WHERE pass < 4
    )
), coded AS (
    SELECT vec_id, label, place, number,
        list_inner_product(part, part) - 2 * list_inner_product(part, entry) + list_inner_product(entry, entry) AS distance
    FROM parts JOIN codebooks USING (place) WHERE pass = 4
    QUALIFY row_number() OVER (PARTITION BY vec_id, place ORDER BY distance, number) = 1
)
SELECT vec_id, string_agg(printf('%02x', number), '' ORDER BY place) AS code, sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (
        SELECT sha256(string_agg(array_to_string(entry::BIGINT[], ','), ',' ORDER BY place, number))
        FROM codebooks WHERE pass = 4
    ) AS codebooks_sha256
FROM coded GROUP BY vec_id, label
