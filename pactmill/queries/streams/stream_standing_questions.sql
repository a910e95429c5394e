-- The flags once all chunks have arrived, by brute force.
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
SELECT question_id, path, count(*) OVER flag AS matching_chunks, chunk_id, page_id,
       round(cosine, 6) AS similarity
FROM pairs WHERE round(cosine, 6) >= 0.7
WINDOW flag AS (PARTITION BY question_id, path)
QUALIFY row_number() OVER (flag ORDER BY round(cosine, 6) DESC, chunk_id) = 1
