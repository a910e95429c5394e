-- The sorted choices of both facets.
WITH choices AS (
    SELECT 'contract_type' AS facet, coalesce(contract_type, 'Unknown') AS value
    FROM contract_register
    UNION
    SELECT 'governing_law', coalesce(extracted_fields.governing_law, '-') FROM contract_register
)
SELECT *, (row_number() OVER (PARTITION BY facet ORDER BY value))::INT AS "position" FROM choices
