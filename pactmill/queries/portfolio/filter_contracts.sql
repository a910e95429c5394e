-- Each saved filter with the contracts that it shows.
WITH listing AS (
    SELECT path, coalesce(filename, regexp_extract(path, '[^/]*$')) AS document_name,
           coalesce(contract_type, 'Unknown') AS contract_type,
           coalesce(extracted_fields.governing_law, '-') AS governing_law,
           coalesce(extracted_fields.party_1_name, '-') AS party_1,
           coalesce(extracted_fields.party_2_name, '-') AS party_2,
           total_elements AS clauses, round(avg_confidence * 100, 1) AS confidence_pct,
           avg_confidence
    FROM contract_register
),
contracts AS (
    SELECT * EXCLUDE (avg_confidence),
           CASE WHEN round(avg_confidence, 9) < 0.7 THEN 'HIGH'
                WHEN round(avg_confidence, 9) < 0.85 THEN 'MEDIUM' ELSE 'LOW' END AS risk_score
    FROM listing
)
SELECT filter_id, c.*
FROM explorer_filters f JOIN contracts c
    ON coalesce(f.contract_type, 'All') IN ('All', c.contract_type)
   AND coalesce(f.governing_law, 'All') IN ('All', c.governing_law)
   AND coalesce(f.risk_score, 'All') IN ('All', c.risk_score)
