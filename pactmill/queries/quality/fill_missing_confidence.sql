-- The extractor's score, or else the readable share of the text.
WITH scored AS (
    SELECT DISTINCT element_id,
           coalesce(confidence_score,
                    length(regexp_replace(content_text, '[^\pL\p{Nd} ]', '', 'g'))
                    / nullif(length(content_text), 0)) AS score,
           CASE WHEN confidence_score IS NOT NULL THEN 'extractor'
                WHEN content_text != '' THEN 'text' ELSE 'none' END AS score_source
    FROM contract_elements
)
SELECT element_id, score AS confidence_score, score_source,
       score_source = 'text' AND score > 0.5 AS rescued
FROM scored
