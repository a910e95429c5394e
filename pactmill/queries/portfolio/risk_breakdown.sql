-- Risk by type and law, with subtotals.
WITH contracts AS (
    SELECT coalesce(contract_type, 'Unknown') AS contract_type,
           coalesce(extracted_fields.governing_law, '-') AS governing_law,
           CASE WHEN round(avg_confidence, 9) < 0.7 THEN 'HIGH'
                WHEN round(avg_confidence, 9) < 0.85 THEN 'MEDIUM' ELSE 'LOW' END AS risk_score,
           total_elements, avg_confidence
    FROM contract_register
)
SELECT contract_type, governing_law, count(*) AS contracts,
       count(*) FILTER (risk_score = 'HIGH') AS high_risk,
       count(*) FILTER (risk_score = 'MEDIUM') AS medium_risk,
       count(*) FILTER (risk_score = 'LOW') AS low_risk,
       coalesce(sum(total_elements), 0)::BIGINT AS clauses, avg(avg_confidence) AS avg_confidence
FROM contracts GROUP BY CUBE (contract_type, governing_law) HAVING count(*) > 0
