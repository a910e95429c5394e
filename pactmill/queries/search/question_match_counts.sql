-- Matches per question, by brute force.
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
compared AS (SELECT *, greatest(round(cosine, 6), 0) AS similarity FROM pairs)
SELECT question_id, count(*) FILTER (similarity >= 0.6) AS matching_chunks,
       count(DISTINCT path) FILTER (similarity >= 0.6) AS matching_contracts,
       max(similarity) AS best_similarity
FROM questions LEFT JOIN compared USING (question_id) GROUP BY question_id
