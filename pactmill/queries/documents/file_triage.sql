-- Each file's format by its bytes.
WITH files AS (SELECT *, content[:5] = '%PDF-'::BLOB AS is_pdf FROM contract_files)
SELECT path,
       CASE WHEN octet_length(content) = 0 THEN 'empty'
            WHEN is_pdf AND contains(content[-1024:]::VARCHAR, '%%EOF') THEN 'pdf'
            WHEN is_pdf THEN 'damaged_pdf'
            WHEN try(decode(content)) IS NOT NULL THEN 'text'
            ELSE 'unreadable' END AS format,
       octet_length(content) AS size_bytes,
       regexp_matches(path, '\.[pP][dD][fF]$') != is_pdf AS misnamed
FROM files
