-- Elements scored above 0.5, flattened.
WITH silver AS (
    SELECT * EXCLUDE (extracted_fields), regexp_extract(path, '[^/]*$') AS document_name,
           unnest(extracted_fields)
    FROM contract_elements WHERE confidence_score > 0.5 OR isnan(confidence_score)
)
SELECT path, document_name, element_type, content_text, confidence_score,
       governing_law, party_1_name, party_2_name, contract_type
FROM silver
