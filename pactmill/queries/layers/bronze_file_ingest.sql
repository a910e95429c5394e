-- Every landed file with the digest of its bytes.
SELECT path, modification_time, length, sha256(content) AS content_sha256 FROM contract_files
