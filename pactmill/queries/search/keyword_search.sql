-- Each question's best chunks by BM25.
WITH postings AS (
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
)
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id))::INT
           AS source_no,
       chunk_id, score
FROM keyword_scores QUALIFY source_no <= k
