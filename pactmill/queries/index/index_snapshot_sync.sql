-- The action that each wanted or stored chunk needs.
WITH wanted AS (
    SELECT DISTINCT element_id AS chunk_id, path, regexp_extract(path, '[^/]*$') AS document_name,
           page_id, element_type, confidence_score, content_text AS chunk_text
    FROM contract_elements
    WHERE (confidence_score > 0.5 OR isnan(confidence_score))
      AND regexp_matches(content_text, '[^\t-\r ]')
),
stored AS (
    SELECT *,
      len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x != 0)) > 0 AS usable
    FROM clause_index
)
SELECT w.*,
       CASE WHEN s.chunk_id IS NULL THEN 'insert'
            WHEN w.chunk_text IS DISTINCT FROM s.chunk_text OR usable IS NOT TRUE THEN 'reembed'
            WHEN (w.path, w.document_name, w.page_id, w.element_type, w.confidence_score)
                IS DISTINCT FROM
                (s.path, s.document_name, s.page_id, s.element_type, s.confidence_score)
            THEN 'update'
            ELSE 'keep' END AS action
FROM wanted w LEFT JOIN stored s ON w.chunk_id = s.chunk_id
UNION ALL
SELECT * EXCLUDE (embedding), 'delete' FROM clause_index ANTI JOIN wanted USING (chunk_id)
