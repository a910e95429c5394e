-- The twenty chunks farthest from the centre of their type.
WITH chunks AS (
    SELECT * REPLACE (embedding::DOUBLE[] AS embedding) FROM clause_index
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
lowered AS (
    SELECT DISTINCT chunk_id,
        translate(chunk_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM chunks
),
rules AS (
    SELECT DISTINCT rule_id, clause_type,
        translate(phrase, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS phrase
    FROM clause_rules
),
matched AS (
    SELECT chunk_id, min(rule_id) AS rule_id, arg_min(clause_type, rule_id) AS clause_type
    FROM lowered JOIN rules ON contains(body, phrase) GROUP BY chunk_id
),
typed AS (FROM chunks JOIN matched USING (chunk_id)),
coordinates AS (
    SELECT clause_type, generate_subscripts(embedding, 1) AS axis,
           unnest(embedding) / sqrt(list_dot_product(embedding, embedding)) AS x
    FROM typed
),
centres AS (
    SELECT clause_type, list(mean ORDER BY axis) AS centre
    FROM (SELECT clause_type, axis, avg(x) AS mean FROM coordinates GROUP BY ALL)
    GROUP BY ALL HAVING bool_or(mean != 0)
),
measured AS (
    SELECT *, round(1 - list_cosine_similarity(embedding, centre), 6) AS distance
    FROM typed JOIN centres USING (clause_type)
)
SELECT clause_type,
       (row_number() OVER (PARTITION BY clause_type ORDER BY distance DESC, chunk_id))::INT
           AS "position",
       chunk_id, path, page_id, distance
FROM measured QUALIFY "position" <= 20
