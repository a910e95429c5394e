-- Quality counts per UTC day once all elements have arrived.
SELECT make_timestamp(epoch_us(extracted_at))::DATE AS day, count(*) AS received,
       count(*) FILTER (confidence_score > 0.5) AS kept, received - kept AS dropped,
       count(*) FILTER (confidence_score > 1 OR isnan(confidence_score)) AS failed_valid_confidence,
       count(*) FILTER (confidence_score > 0.5 AND content_text IS NULL) AS failed_non_null_content
FROM contract_elements GROUP BY 1
