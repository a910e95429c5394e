-- Contracts per governing law.
SELECT coalesce(extracted_fields.governing_law, '-') AS governing_law, count(*) AS contracts,
       count(*) / (SELECT count(*) FROM contract_register) AS share
FROM contract_register GROUP BY 1
