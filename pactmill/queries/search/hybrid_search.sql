-- Reciprocal rank fusion of the vector and keyword rankings.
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
postings AS (
    SELECT chunk_id, word, count(*) AS f, sum(count(*)) OVER (PARTITION BY chunk_id) AS words,
           count(*) OVER (PARTITION BY word) AS d
    FROM (SELECT chunk_id, lower(unnest(regexp_extract_all(chunk_text, '[\pL\p{Nd}]+'))) AS word
          FROM clause_index)
    GROUP BY chunk_id, word
),
corpus AS (SELECT count(DISTINCT chunk_id) AS n, sum(f) / n AS mean_words FROM postings),
asked AS (
    SELECT DISTINCT question_id, least(greatest(coalesce(num_results, 5), 1), 10) AS k,
           lower(unnest(regexp_extract_all(query_text, '[\pL\p{Nd}]+'))) AS word
    FROM review_questions
),
keyword_scores AS (
    SELECT question_id, k, chunk_id,
           round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f
                     / (f + 1.2 * (0.25 + 0.75 * words / mean_words))), 6) AS score
    FROM asked JOIN postings USING (word), corpus GROUP BY ALL
),
by_vector AS (
    SELECT question_id, k, chunk_id,
           (row_number() OVER (PARTITION BY question_id ORDER BY distance, chunk_id))::INT
               AS vector_rank
    FROM pairs QUALIFY vector_rank <= 50
),
by_keyword AS (
    SELECT question_id, k, chunk_id,
           (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id))::INT
               AS keyword_rank
    FROM keyword_scores QUALIFY keyword_rank <= 50
),
fused AS (
    SELECT *, round(coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + keyword_rank), 0), 9)
                  AS score
    FROM by_vector FULL JOIN by_keyword USING (question_id, k, chunk_id)
)
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id))::INT
           AS source_no,
       chunk_id, document_name, page_id, vector_rank, keyword_rank, score
FROM fused JOIN clause_index USING (chunk_id) QUALIFY source_no <= k
