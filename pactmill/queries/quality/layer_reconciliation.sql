-- What each layer holds of every known path.
WITH counts AS (
    SELECT path, f.length IS NOT NULL AS has_file, coalesce(e.total, 0) AS element_rows,
           coalesce(e.kept, 0) AS silver_rows, r.listed IS NOT NULL AS in_register,
           r.total_elements AS register_clauses, coalesce(i.total, 0) AS index_chunks
    FROM contract_files f
    FULL JOIN (SELECT path, count(*) AS total, count(*) FILTER (confidence_score > 0.5) AS kept
               FROM contract_elements GROUP BY path) e USING (path)
    FULL JOIN (SELECT *, true AS listed FROM contract_register) r USING (path)
    FULL JOIN (SELECT path, count(*) AS total FROM clause_index GROUP BY path) i USING (path)
)
SELECT *,
       CASE WHEN has_file AND element_rows = 0 THEN 'not_extracted'
            WHEN NOT has_file AND element_rows = 0 THEN 'no_source'
            WHEN silver_rows = 0 THEN 'all_dropped'
            WHEN NOT in_register THEN 'not_registered'
            WHEN register_clauses = silver_rows THEN 'consistent'
            ELSE 'count_differs' END AS state
FROM counts
