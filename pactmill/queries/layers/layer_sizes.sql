-- What the three layers hold after a full refresh.
WITH silver AS (
    SELECT * EXCLUDE (extracted_fields), regexp_extract(path, '[^/]*$') AS document_name,
           unnest(extracted_fields)
    FROM contract_elements WHERE confidence_score > 0.5 OR isnan(confidence_score)
),
gold AS (
    SELECT document_name, governing_law, party_1_name, party_2_name, contract_type, count(*) AS n
    FROM silver GROUP BY ALL
)
SELECT 'bronze' AS quality, count(*) AS row_count,
       count(DISTINCT regexp_extract(path, '[^/]*$')) AS document_names, NULL::BIGINT AS clauses
FROM contract_files
UNION ALL SELECT 'silver', count(*), count(DISTINCT document_name), count(*) FROM silver
UNION ALL SELECT 'gold', count(*), count(DISTINCT document_name), coalesce(sum(n), 0)::BIGINT
FROM gold
