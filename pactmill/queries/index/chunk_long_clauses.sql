-- Passages of 200 words, 160 apart.
WITH wanted AS (
    SELECT DISTINCT element_id AS chunk_id, path, regexp_extract(path, '[^/]*$') AS document_name,
           page_id, element_type, confidence_score, content_text AS chunk_text
    FROM contract_elements
    WHERE (confidence_score > 0.5 OR isnan(confidence_score))
      AND regexp_matches(content_text, '[^\t-\r ]')
),
worded AS (SELECT *, regexp_extract_all(chunk_text, '[^\t-\r ]+') AS words FROM wanted),
starts AS (SELECT *, unnest(range(0, len(words), 160)) AS start FROM worded)
SELECT chunk_id AS element_id, (start // 160)::INT AS passage_no, document_name, page_id,
       element_type, confidence_score,
       array_to_string(words[start + 1:start + 200], ' ') AS chunk_text,
       len(words[start + 1:start + 200])::INT AS word_count
FROM starts WHERE start = 0 OR start - 160 + 200 < len(words)
