-- Lines grouped from one clause number to the next.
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
body AS (
    SELECT *, regexp_matches(line, '^[0-9]+\.[0-9]* ')
              OR element_no = min(element_no) OVER (PARTITION BY path) AS starts
    FROM lines WHERE NOT regexp_full_match(line, '- [0-9]+ -')
),
numbered AS (
    SELECT *, (count_if(starts) OVER (PARTITION BY path ORDER BY element_no))::INT AS clause_no
    FROM body
)
SELECT path, clause_no, min(page_id) AS first_page, max(page_id) AS last_page,
       count(*)::INT AS line_count, string_agg(line, ' ' ORDER BY element_no) AS clause_text
FROM numbered GROUP BY ALL
