-- Quality of distinct elements per filing year and element type.
SELECT if(contains(path, '/'), split_part(path, '/', 1), NULL) AS filing_year, element_type,
       count(*) AS elements, count(DISTINCT path) AS documents,
       count(*) FILTER (confidence_score > 0.5) AS kept,
       count(*) FILTER (content_text IS NULL) AS null_text,
       count(*) FILTER ((confidence_score BETWEEN 0 AND 1) IS NOT TRUE) AS invalid_scores,
       avg(confidence_score) FILTER (confidence_score BETWEEN 0 AND 1) AS avg_confidence
FROM (SELECT DISTINCT * FROM contract_elements) GROUP BY ALL
