-- The index once all changes have arrived.
WITH latest AS (
    FROM chunk_changes WHERE change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY committed_at DESC, change_id DESC) = 1
)
SELECT c.chunk_id, c.path, regexp_extract(c.path, '[^/]*$') AS document_name, c.page_id,
       c.element_type, c.confidence_score, c.chunk_text, change_id AS last_change_id,
       i.chunk_id IS NULL OR c.chunk_text IS DISTINCT FROM i.chunk_text AS text_changed
FROM latest c LEFT JOIN clause_index i ON c.chunk_id = i.chunk_id WHERE change_type != 'delete'
UNION ALL
SELECT * EXCLUDE (embedding), NULL, false FROM clause_index ANTI JOIN latest USING (chunk_id)
