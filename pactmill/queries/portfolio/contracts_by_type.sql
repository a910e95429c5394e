-- Contracts per type.
SELECT coalesce(contract_type, 'Unknown') AS contract_type, count(*) AS contracts
FROM contract_register GROUP BY 1
