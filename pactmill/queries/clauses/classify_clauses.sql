-- Each element's lowest matching rule.
WITH lowered AS (
    SELECT DISTINCT element_id,
        translate(content_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM contract_elements
),
rules AS (
    SELECT DISTINCT rule_id, clause_type,
        translate(phrase, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS phrase
    FROM clause_rules
),
matched AS (
    SELECT element_id, min(rule_id) AS rule_id, arg_min(clause_type, rule_id) AS clause_type
    FROM lowered JOIN rules ON contains(body, phrase) GROUP BY element_id
)
SELECT DISTINCT element_id, path, coalesce(clause_type, 'other') AS clause_type, rule_id
FROM contract_elements LEFT JOIN matched USING (element_id)
