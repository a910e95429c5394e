-- The values of fields that vary within a path.
WITH silver AS (
    SELECT * EXCLUDE (extracted_fields), regexp_extract(path, '[^/]*$') AS document_name,
           unnest(extracted_fields)
    FROM contract_elements WHERE confidence_score > 0.5 OR isnan(confidence_score)
)
SELECT path, field, value, count(*) AS element_rows, min(element_id) AS first_element_id
FROM silver UNPIVOT INCLUDE NULLS (
    value FOR field IN (governing_law, party_1_name, party_2_name, contract_type))
GROUP BY path, field, value
QUALIFY count(*) OVER (PARTITION BY path, field) > 1
