-- The three headline figures.
SELECT count(*) AS total_contracts, sum(total_elements)::BIGINT AS total_clauses,
       round(avg(avg_confidence) * 100, 1) AS avg_confidence
FROM contract_register
