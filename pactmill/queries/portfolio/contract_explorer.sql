-- All contracts as displayed, best confidence first.
WITH listing AS (
    SELECT path, coalesce(filename, regexp_extract(path, '[^/]*$')) AS document_name,
           coalesce(contract_type, 'Unknown') AS contract_type,
           coalesce(extracted_fields.governing_law, '-') AS governing_law,
           coalesce(extracted_fields.party_1_name, '-') AS party_1,
           coalesce(extracted_fields.party_2_name, '-') AS party_2,
           total_elements AS clauses, round(avg_confidence * 100, 1) AS confidence_pct,
           avg_confidence
    FROM contract_register
)
SELECT path, row_number() OVER (ORDER BY avg_confidence DESC NULLS LAST, path) AS "position",
       * EXCLUDE (path, avg_confidence)
FROM listing
