-- The numbered sources of each successful search.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
hits AS (
    SELECT request_id, query_text, search_error, generate_subscripts(hits, 1)::INT AS source_no,
           unnest(hits, recursive := true)
    FROM requests
)
SELECT request_id, source_no, document_name, page_id, element_type, chunk_text,
       CASE WHEN distance IS NULL THEN 1 WHEN isnan(distance) THEN 0
            ELSE greatest(1 - distance, 0) END AS similarity,
       if(isfinite(similarity), printf('%.0f%%', similarity * 100), NULL) AS similarity_short,
       if(isfinite(similarity), printf('%.1f%%', similarity * 100), NULL) AS similarity_pct,
       if(isfinite(confidence_score), printf('%.1f%%', confidence_score * 100), NULL)
           AS confidence_pct
FROM hits WHERE query_text != '' AND coalesce(search_error, '') = ''
