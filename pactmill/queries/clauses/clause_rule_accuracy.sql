-- Labels against rule predictions, per type.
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
cases AS (
    SELECT l.clause_type AS verdict, coalesce(m.clause_type, 'other') AS prediction
    FROM clause_labels l LEFT JOIN matched m USING (element_id)
    WHERE l.clause_type IS NOT NULL AND element_id IN (SELECT element_id FROM contract_elements)
),
types AS (SELECT verdict AS clause_type FROM cases UNION SELECT prediction FROM cases)
SELECT clause_type, count(*) FILTER (verdict = clause_type) AS labelled,
       count(*) FILTER (prediction = clause_type) AS predicted,
       count(*) FILTER (verdict = clause_type AND prediction = clause_type) AS agreed,
       agreed / nullif(predicted, 0) AS "precision", agreed / nullif(labelled, 0) AS recall
FROM types, cases GROUP BY clause_type
