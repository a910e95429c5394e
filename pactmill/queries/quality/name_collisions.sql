-- The paths of gold groups that span several.
WITH silver AS (
    SELECT * EXCLUDE (extracted_fields), regexp_extract(path, '[^/]*$') AS document_name,
           unnest(extracted_fields)
    FROM contract_elements WHERE confidence_score > 0.5 OR isnan(confidence_score)
)
SELECT document_name, governing_law, party_1_name, party_2_name, contract_type, path,
       count(*) AS path_clauses, count(*) OVER merged AS group_paths,
       (sum(count(*)) OVER merged)::BIGINT AS group_clauses
FROM silver GROUP BY 1, 2, 3, 4, 5, 6
WINDOW merged AS (
    PARTITION BY document_name, governing_law, party_1_name, party_2_name, contract_type)
QUALIFY group_paths > 1
