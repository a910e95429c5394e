-- Each page's host and path, and the longest rule that fits them with its verdict, if any does.
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
addresses AS (
    SELECT page_id,
           if(contains(url, '://'), url[instr(url, '://') + 3:], '')
               .split_part('#', 1).split_part('?', 1) AS address
    FROM pages
),
parts AS (
    SELECT row_number() OVER () AS page_no, page_id,
           translate(split_part(address, '/', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           address[length(split_part(address, '/', 1)) + 1:] AS path
    FROM addresses
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, verdict
FROM parts
LEFT JOIN rules
    ON (parts.host = rules.host OR suffix(parts.host, '.' || rules.host))
   AND prefix(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY length(rule) DESC) = 1
