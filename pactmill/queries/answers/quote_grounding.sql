-- Each cited quote against the text of its source.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
replies AS (SELECT DISTINCT ON (reply_id) * FROM model_replies),
found AS (
    SELECT reply_id, request_id, '["“”]([^"“”]+)["“”] \[Source ([0-9]{1,9})\]' AS pattern,
           regexp_extract_all(choices[1].content, pattern, 1) AS quotes,
           regexp_extract_all(choices[1].content, pattern, 2)::INT[] AS numbers
    FROM replies WHERE model_error IS NULL
),
quoted AS (
    SELECT reply_id, request_id, generate_subscripts(quotes, 1)::INT AS quote_no,
           unnest(numbers) AS source_no, unnest(quotes) AS quote
    FROM found
),
compared AS (
    SELECT *, list_transform([hits[source_no].chunk_text, quote], lambda text: regexp_replace(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\t-\r ]+', ' ', 'g')) AS plain
    FROM quoted LEFT JOIN requests USING (request_id)
)
SELECT reply_id, quote_no, source_no, quote,
       CASE WHEN source_no < 1 OR source_no > coalesce(len(hits), 0) THEN 'no_source'
            WHEN contains(plain[1], plain[2]) THEN 'grounded' ELSE 'not_found' END AS verdict
FROM compared
