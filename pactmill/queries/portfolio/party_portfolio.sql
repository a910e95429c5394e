-- Totals per party.
WITH names AS (
    SELECT path, unnest([extracted_fields.party_1_name, extracted_fields.party_2_name]) AS name
    FROM contract_register
),
signed AS (
    SELECT DISTINCT path, regexp_replace(
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS party
    FROM names WHERE party != ''
)
SELECT s.party, count(*) AS contracts, count(DISTINCT other.party) AS counterparties,
       count(DISTINCT extracted_fields.governing_law) AS jurisdictions,
       coalesce(sum(total_elements), 0)::BIGINT AS clauses,
       count(*) FILTER (round(avg_confidence, 9) < 0.7) AS high_risk
FROM signed s JOIN contract_register USING (path)
LEFT JOIN signed other ON other.path = s.path AND other.party != s.party
GROUP BY s.party
