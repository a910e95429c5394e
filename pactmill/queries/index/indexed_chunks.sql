-- The chunks of a rebuilt index, without their vectors.
WITH wanted AS (
    SELECT DISTINCT element_id AS chunk_id, path, regexp_extract(path, '[^/]*$') AS document_name,
           page_id, element_type, confidence_score, content_text AS chunk_text
    FROM contract_elements
    WHERE (confidence_score > 0.5 OR isnan(confidence_score))
      AND regexp_matches(content_text, '[^\t-\r ]')
)
SELECT * FROM wanted
