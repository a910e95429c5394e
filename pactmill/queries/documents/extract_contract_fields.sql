-- Law, parties and type of each readable file.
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
joined AS (
    SELECT path, string_agg(line, ' ' ORDER BY element_no) AS body,
           arg_min(line[:-11], element_no)
               FILTER (element_no < 3 AND regexp_full_match(line, '(?i)[a-z ]+ agreement')) AS title
    FROM lines GROUP BY path
),
fields AS (
    SELECT path, title AS contract_type,
           nullif(regexp_extract(body, '(?i)governed by the laws of ([^,.;]{1,60})[,.;]', 1), '')
               AS governing_law,
           regexp_extract(body, '(?i)between ([^()]{1,100}) \([^()]{1,100}\) and ([^()]{1,100}) \(',
                          ['a', 'b']) AS parties,
           nullif(parties['a'], '') AS party_1_name, nullif(parties['b'], '') AS party_2_name
    FROM joined
)
SELECT path, governing_law, party_1_name, party_2_name, contract_type FROM fields
