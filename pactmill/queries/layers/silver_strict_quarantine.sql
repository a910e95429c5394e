-- Elements scored 0.8 or more, flattened.
SELECT element_id, page_id, path, regexp_extract(path, '[^/]*$') AS document_name, element_type,
       content_text, confidence_score, unnest(extracted_fields)
FROM contract_elements WHERE confidence_score >= 0.8 OR isnan(confidence_score)
