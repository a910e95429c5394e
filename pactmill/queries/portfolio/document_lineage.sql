-- Kept elements beside their registered contracts.
SELECT element_id, path, regexp_extract(path, '[^/]*$') AS document_name, page_id, element_type,
       content_text, confidence_score, contract_type, total_elements, avg_confidence,
       CASE WHEN round(avg_confidence, 9) < 0.7 THEN 'HIGH'
            WHEN round(avg_confidence, 9) < 0.85 THEN 'MEDIUM' ELSE 'LOW' END AS risk_score
FROM contract_elements JOIN contract_register USING (path)
WHERE confidence_score > 0.5 OR isnan(confidence_score)
