-- The outcome of each request.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
latest AS (
    FROM model_replies
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY replied_at DESC, reply_id DESC) = 1
)
SELECT request_id,
       CASE WHEN coalesce(query_text, '') = '' THEN 'skipped'
            WHEN regexp_matches(search_error, '(?i)syncing|not ready|initializing')
                THEN 'index_syncing'
            WHEN search_error != '' THEN 'search_error'
            WHEN coalesce(len(hits), 0) = 0 THEN 'no_results'
            WHEN model_error IS NOT NULL OR coalesce(len(choices), 0) = 0 THEN 'model_error'
            ELSE 'answered' END AS status,
       if(status = 'answered', choices[1].content, NULL) AS answer,
       CASE WHEN status IN ('index_syncing', 'search_error') THEN search_error
            WHEN status = 'model_error' THEN model_error END AS error,
       if(status IN ('model_error', 'answered'), len(hits), 0)::INT AS source_count
FROM requests LEFT JOIN latest USING (request_id)
