-- Elements grouped by the number of headings so far.
WITH numbered AS (
    SELECT *, count(*) FILTER (element_type = 'section_header')
                  OVER (PARTITION BY path ORDER BY element_id) AS headings
    FROM (SELECT DISTINCT * FROM contract_elements)
)
SELECT path, headings::INT AS section_no,
       max(content_text) FILTER (element_type = 'section_header') AS heading,
       min(element_id) AS first_element_id, count(*) AS element_count,
       min(page_id) AS first_page, max(page_id) AS last_page
FROM numbered GROUP BY ALL
