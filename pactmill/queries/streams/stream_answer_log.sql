-- Replies paired with their requests once both logs have arrived.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
replies AS (SELECT DISTINCT ON (reply_id) * FROM model_replies)
SELECT reply_id, request_id, query_text,
       model_error IS NOT NULL OR coalesce(len(choices), 0) = 0 AS failed,
       if(failed, NULL, choices[1].content) AS answer,
       coalesce(list_sort(list_distinct(list_transform(hits, lambda hit: hit.document_name))), [])
           AS source_documents,
       epoch_us(replied_at) - epoch_us(asked_at) AS wait_micros
FROM replies JOIN requests USING (request_id)
WHERE wait_micros BETWEEN 0 AND 300000000
