-- The gold table without its processing time.
WITH silver AS (
    SELECT * EXCLUDE (extracted_fields), regexp_extract(path, '[^/]*$') AS document_name,
           unnest(extracted_fields)
    FROM contract_elements WHERE confidence_score > 0.5 OR isnan(confidence_score)
)
SELECT document_name, governing_law, party_1_name, party_2_name, contract_type,
       count(*) AS total_clauses, avg(confidence_score) AS avg_confidence,
       coalesce(list_sort(list(element_type) FILTER (element_type IS NOT NULL)), [])
           AS clause_types,
       max(length(content_text))::INT AS longest_clause_chars,
       CASE WHEN round(avg(confidence_score), 9) < 0.7 THEN 'HIGH'
            WHEN round(avg(confidence_score), 9) < 0.85 THEN 'MEDIUM' ELSE 'LOW' END AS risk_score
FROM silver GROUP BY ALL
