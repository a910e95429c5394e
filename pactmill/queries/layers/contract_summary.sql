-- One row per path, each field by majority.
WITH silver AS (
    SELECT * EXCLUDE (extracted_fields), regexp_extract(path, '[^/]*$') AS document_name,
           unnest(extracted_fields)
    FROM contract_elements WHERE confidence_score > 0.5 OR isnan(confidence_score)
),
votes AS (
    SELECT path, field, value, count(*) AS votes
    FROM silver
    UNPIVOT (value FOR field IN (governing_law, party_1_name, party_2_name, contract_type))
    GROUP BY path, field, value
    QUALIFY row_number() OVER (PARTITION BY path, field ORDER BY count(*) DESC, value) = 1
),
contracts AS (
    SELECT * FROM (
        SELECT path, document_name AS filename, count(*) AS total_elements,
               avg(confidence_score) AS avg_confidence
        FROM silver GROUP BY ALL
    ) LEFT JOIN (
        SELECT path,
               max(value) FILTER (field = 'governing_law') AS governing_law,
               max(value) FILTER (field = 'party_1_name') AS party_1_name,
               max(value) FILTER (field = 'party_2_name') AS party_2_name,
               max(value) FILTER (field = 'contract_type') AS contract_type
        FROM votes GROUP BY path
    ) USING (path)
)
SELECT path, filename, governing_law, party_1_name, party_2_name, contract_type,
       total_elements, avg_confidence,
       CASE WHEN round(avg_confidence, 9) < 0.7 THEN 'HIGH'
            WHEN round(avg_confidence, 9) < 0.85 THEN 'MEDIUM' ELSE 'LOW' END AS risk_score
FROM contracts
