-- The context and user message of each successful search.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
hits AS (
    SELECT request_id, query_text, search_error, generate_subscripts(hits, 1)::INT AS source_no,
           unnest(hits, recursive := true)
    FROM requests
)
SELECT request_id,
       string_agg(format(E'[Source {}: {}, Page {}, {}]\n{}', source_no,
                         coalesce(document_name, 'None'), coalesce(page_id::VARCHAR, 'None'),
                         coalesce(element_type, 'None'), coalesce(chunk_text, 'None')),
                  E'\n\n---\n\n' ORDER BY source_no) AS context,
       'Question: ' || query_text || E'\n\nContract excerpts:\n\n' || context AS user_prompt
FROM hits WHERE query_text != '' AND coalesce(search_error, '') = ''
GROUP BY request_id, query_text
