-- Each question's nearest contracts, by brute force.
WITH chunks AS (
    SELECT * REPLACE (embedding::DOUBLE[] AS embedding) FROM clause_index
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
questions AS (
    SELECT * REPLACE (embedding::DOUBLE[] AS embedding) FROM review_questions
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x != 0)) > 0 AND query_text != ''
),
pairs AS (
    SELECT question_id, least(greatest(coalesce(num_results, 5), 1), 10) AS k,
           c.* EXCLUDE (embedding), list_cosine_similarity(q.embedding, c.embedding) AS cosine,
           round(1 - cosine, 6) AS distance
    FROM questions q, chunks c
),
best AS (
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY question_id, path ORDER BY distance, chunk_id) = 1
)
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY distance, chunk_id))::INT
           AS contract_no,
       path, chunk_id, page_id, chunk_text, distance
FROM best QUALIFY contract_no <= k
