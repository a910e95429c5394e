-- Each served source against the present index.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
hits AS (
    SELECT request_id, query_text, search_error, generate_subscripts(hits, 1)::INT AS source_no,
           unnest(hits, recursive := true)
    FROM requests
)
SELECT request_id, source_no, h.document_name, h.page_id,
       CASE WHEN count(chunk_id) FILTER (h.chunk_text IS NOT DISTINCT FROM i.chunk_text) > 0
                THEN 'current'
            WHEN count(chunk_id) > 0 THEN 'changed' ELSE 'gone' END AS state
FROM hits h LEFT JOIN clause_index i
    ON h.document_name IS NOT DISTINCT FROM i.document_name
   AND h.page_id IS NOT DISTINCT FROM i.page_id
GROUP BY ALL
