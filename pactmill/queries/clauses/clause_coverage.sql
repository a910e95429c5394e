-- Kept clauses for every contract and clause type.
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
),
kept AS (
    SELECT DISTINCT element_id, path, page_id FROM contract_elements
    WHERE confidence_score > 0.5 OR isnan(confidence_score)
),
checklist AS (SELECT DISTINCT path, clause_type FROM kept, clause_rules)
SELECT path, clause_type, count(element_id) AS clauses, min(page_id) AS first_page
FROM checklist LEFT JOIN (FROM kept JOIN matched USING (element_id)) USING (path, clause_type)
GROUP BY ALL
