-- Silver rows that pass and fail each rule.
WITH silver AS (
    SELECT * EXCLUDE (extracted_fields), regexp_extract(path, '[^/]*$') AS document_name,
           unnest(extracted_fields)
    FROM contract_elements WHERE confidence_score > 0.5 OR isnan(confidence_score)
)
SELECT 'valid_confidence' AS rule, count(*) FILTER (confidence_score BETWEEN 0 AND 1) AS passed,
       count(*) - passed AS failed
FROM silver
UNION ALL
SELECT 'non_null_content', count(content_text), count(*) - count(content_text) FROM silver
