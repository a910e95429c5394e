-- The three lowest scores of each risky contract.
WITH silver AS (
    SELECT * EXCLUDE (extracted_fields), regexp_extract(path, '[^/]*$') AS document_name,
           unnest(extracted_fields)
    FROM contract_elements WHERE confidence_score > 0.5 OR isnan(confidence_score)
),
tiers AS (
    SELECT path,
           CASE WHEN round(avg(confidence_score), 9) < 0.7 THEN 'HIGH'
                WHEN round(avg(confidence_score), 9) < 0.85 THEN 'MEDIUM' ELSE 'LOW' END
               AS risk_score
    FROM silver GROUP BY path
)
SELECT path,
       (row_number() OVER (PARTITION BY path ORDER BY confidence_score, element_id))::INT
           AS review_no,
       risk_score, element_id, page_id, content_text, confidence_score
FROM (SELECT DISTINCT * FROM silver) JOIN tiers USING (path) WHERE risk_score != 'LOW'
QUALIFY review_no <= 3
