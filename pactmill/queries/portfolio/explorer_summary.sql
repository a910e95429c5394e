-- The explorer's four figures.
SELECT count(*) AS contracts,
       avg(round(avg_confidence * 100, 1)) FILTER (NOT isnan(avg_confidence)) AS avg_confidence_pct,
       coalesce(sum(total_elements), 0)::BIGINT AS total_clauses,
       count(DISTINCT coalesce(contract_type, 'Unknown')) AS contract_types
FROM contract_register
