-- The citations of each written answer.
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
replies AS (SELECT DISTINCT ON (reply_id) * FROM model_replies),
cited AS (
    SELECT reply_id, request_id, coalesce(len(hits), 0)::INT AS source_count,
           regexp_extract_all(choices[1].content, '\[Source ([0-9]{1,9})\]', 1)::INT[] AS numbers
    FROM replies LEFT JOIN requests USING (request_id)
    WHERE model_error IS NULL AND choices[1].content IS NOT NULL
)
SELECT reply_id, request_id, source_count, len(numbers)::INT AS citations,
       len(list_filter(numbers, lambda n: n < 1 OR n > source_count))::INT AS invalid_citations,
       list_filter(range(1, source_count + 1), lambda n: n IN numbers)::INT[] AS cited_sources,
       len(numbers) > 0 AND list_min(numbers) >= 1 AND list_max(numbers) <= source_count AS passed
FROM cited
