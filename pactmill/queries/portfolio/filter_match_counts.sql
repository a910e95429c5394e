-- Contracts shown by each saved filter.
WITH contracts AS (
    SELECT coalesce(contract_type, 'Unknown') AS contract_type,
           coalesce(extracted_fields.governing_law, '-') AS governing_law,
           CASE WHEN round(avg_confidence, 9) < 0.7 THEN 'HIGH'
                WHEN round(avg_confidence, 9) < 0.85 THEN 'MEDIUM' ELSE 'LOW' END AS risk_score,
           total_elements, avg_confidence
    FROM contract_register
)
SELECT filter_id, count(c.risk_score) AS shown, (SELECT count(*) FROM contracts) AS total
FROM explorer_filters f LEFT JOIN contracts c
    ON coalesce(f.contract_type, 'All') IN ('All', c.contract_type)
   AND coalesce(f.governing_law, 'All') IN ('All', c.governing_law)
   AND coalesce(f.risk_score, 'All') IN ('All', c.risk_score)
GROUP BY filter_id
