-- The register's figures before and after the fresh contracts replace their stored rows.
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
),
stored AS (
    SELECT path, contract_type, extracted_fields.governing_law, total_elements, avg_confidence
    FROM contract_register
),
listed AS (
    SELECT stage, coalesce(contract_type, 'Unknown') AS contract_type,
           coalesce(governing_law, '-') AS governing_law, total_elements, avg_confidence,
           CASE WHEN round(avg_confidence, 9) < 0.7 THEN 'HIGH'
                WHEN round(avg_confidence, 9) < 0.85 THEN 'MEDIUM' ELSE 'LOW' END AS risk_score
    FROM (
        SELECT 'before' AS stage, * FROM stored
        UNION ALL BY NAME SELECT 'after' AS stage, * FROM stored ANTI JOIN contracts USING (path)
        UNION ALL BY NAME SELECT 'after' AS stage, * FROM contracts
    )
),
stages(stage) AS (VALUES ('before'), ('after'))
SELECT stage, 'kpi' AS dataset,
       unnest(['total_contracts', 'total_clauses', 'avg_confidence']) AS label,
       unnest([count(risk_score), sum(total_elements), round(avg(avg_confidence) * 100, 1)]) AS value
FROM stages LEFT JOIN listed USING (stage) GROUP BY stage
UNION ALL SELECT stage, 'by_type', contract_type, count(*) FROM listed GROUP BY ALL
UNION ALL SELECT stage, 'by_law', governing_law, count(*) FROM listed GROUP BY ALL
UNION ALL
SELECT stages.stage, 'selection', filter_id::VARCHAR, count(c.risk_score)
FROM stages CROSS JOIN explorer_filters f LEFT JOIN listed c
    ON c.stage = stages.stage
   AND coalesce(f.contract_type, 'All') IN ('All', c.contract_type)
   AND coalesce(f.governing_law, 'All') IN ('All', c.governing_law)
   AND coalesce(f.risk_score, 'All') IN ('All', c.risk_score)
GROUP BY ALL
