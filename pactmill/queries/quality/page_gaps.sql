-- The stretches between covered pages, with a fence before and after each document.
WITH paged AS (SELECT * FROM contract_elements WHERE page_id >= 1),
fences AS (
    SELECT path, page_id::BIGINT AS page FROM paged WHERE confidence_score > 0.5
    UNION SELECT path, 0 FROM paged
    UNION SELECT path, max(page_id::BIGINT) + 1 FROM paged GROUP BY path
),
steps AS (SELECT *, lead(page) OVER (PARTITION BY path ORDER BY page) AS next_page FROM fences)
SELECT path, (page + 1)::INT AS first_page, (next_page - 1)::INT AS last_page,
       (next_page - page - 1)::INT AS missing_pages
FROM steps WHERE next_page > page + 1
