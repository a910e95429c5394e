-- Each question's nearest eligible chunks, by brute force.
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
)
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY distance, chunk_id))::INT
           AS source_no,
       chunk_id, path, page_id, distance
FROM pairs JOIN questions q USING (question_id) LEFT JOIN contract_register r USING (path)
WHERE coalesce(q.contract_type, 'All') IN ('All', coalesce(r.contract_type, 'Unknown'))
  AND coalesce(q.governing_law, 'All') IN ('All', coalesce(r.extracted_fields.governing_law, '-'))
QUALIFY source_no <= k
