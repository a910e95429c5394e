-- The hundred most widely shared wordings.
WITH worded AS (
    SELECT DISTINCT element_id, path, trim(regexp_replace(
        translate(content_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\t-\r ]+', ' ', 'g'), ' ') AS wording
    FROM contract_elements
    WHERE (confidence_score > 0.5 OR isnan(confidence_score)) AND element_type = 'text'
),
shared AS (
    SELECT wording, count(DISTINCT path) AS contracts, count(*) AS occurrences
    FROM worded WHERE wording != '' GROUP BY wording HAVING contracts > 1
)
SELECT (row_number() OVER (ORDER BY contracts DESC, occurrences DESC, wording))::INT AS "position",
       *
FROM shared QUALIFY "position" <= 100
