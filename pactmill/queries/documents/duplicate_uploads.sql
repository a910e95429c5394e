-- Files whose bytes had landed before.
SELECT path, first_value(path) OVER (twins ORDER BY modification_time, path) AS original_path,
       count(*) OVER twins AS copies, octet_length(content) AS size_bytes
FROM contract_files WHERE octet_length(content) > 0
WINDOW twins AS (PARTITION BY content)
QUALIFY path != original_path
