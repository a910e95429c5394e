-- Every problem of every index entry.
WITH checked AS (
    SELECT chunk_id, path, unnest([
        CASE WHEN embedding IS NULL THEN 'no_vector'
             WHEN len(embedding) != 64 THEN 'wrong_size'
             WHEN len(list_filter(embedding, lambda x: isfinite(x))) != 64 THEN 'not_finite'
             WHEN len(list_filter(embedding, lambda x: x != 0)) = 0 THEN 'zero_vector'
             WHEN abs(sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) - 1) > 0.01
             THEN 'not_unit' END,
        CASE WHEN regexp_matches(chunk_text, '[^\t-\r ]') IS NOT TRUE THEN 'no_text' END,
        CASE WHEN coalesce(document_name, '') = '' OR page_id IS NULL THEN 'no_lineage' END
    ]) AS problem
    FROM clause_index
)
SELECT chunk_id, problem, path FROM checked WHERE problem IS NOT NULL
