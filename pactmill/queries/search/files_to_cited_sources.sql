-- Each question's nearest lines by the cosine of word counts.
WITH texts AS (
    SELECT path, string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(12)) AS pages
    FROM (SELECT path, try(decode(content)) AS body FROM contract_files)
    WHERE NOT starts_with(body, '%PDF-')
),
pages AS (
    SELECT path, generate_subscripts(pages, 1) AS page_id,
           string_split(unnest(pages), chr(10)) AS lines
    FROM texts
),
stripped AS (
    SELECT path, page_id, generate_subscripts(lines, 1) AS line_no,
           regexp_replace(unnest(lines), '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS line
    FROM pages
),
lines AS (
    SELECT path, page_id::INT AS page_id, line,
           (row_number() OVER (PARTITION BY path ORDER BY page_id, line_no) - 1)::INT AS element_no,
           length(regexp_replace(line, '[^\pL\p{Nd} ]', '', 'g')) / length(line) AS score
    FROM stripped WHERE line != ''
),
line_words AS (
    SELECT path, element_no, word, count(*) AS n,
           sqrt(sum(count(*) ** 2) OVER (PARTITION BY path, element_no)) AS norm
    FROM (SELECT *, lower(unnest(regexp_extract_all(line, '[\pL\p{Nd}]+'))) AS word
          FROM lines WHERE score > 0.5)
    GROUP BY path, element_no, word
),
question_words AS (
    SELECT question_id, least(greatest(coalesce(num_results, 5), 1), 10) AS k, word,
           count(*) AS n, sqrt(sum(count(*) ** 2) OVER (PARTITION BY question_id)) AS norm
    FROM (SELECT *, lower(unnest(regexp_extract_all(query_text, '[\pL\p{Nd}]+'))) AS word
          FROM review_questions)
    GROUP BY question_id, num_results, word
),
pairs AS (
    SELECT question_id, k, path, element_no,
           round(1 - sum(q.n * l.n) / max(q.norm * l.norm), 6) AS distance
    FROM question_words q JOIN line_words l USING (word) GROUP BY ALL
)
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY distance, path, element_no))::INT
           AS source_no,
       path, regexp_extract(path, '[^/]*$') AS document_name, element_no, page_id,
       line AS chunk_text, distance
FROM pairs JOIN lines USING (path, element_no) QUALIFY source_no <= k
