-- The isotonic fit by its max-min formula over all ranges of scores.
WITH tallies AS (
    SELECT confidence_score, count(*) AS labels, count(*) FILTER (is_correct) AS correct
    FROM clause_labels
    JOIN (SELECT DISTINCT element_id, confidence_score FROM contract_elements) USING (element_id)
    WHERE NOT holdout AND is_correct IS NOT NULL AND confidence_score BETWEEN 0 AND 1
    GROUP BY confidence_score
),
running AS (
    SELECT *, sum(labels) OVER upward AS labels_so_far, sum(correct) OVER upward AS correct_so_far
    FROM tallies WINDOW upward AS (ORDER BY confidence_score)
),
ranges AS (
    SELECT high.confidence_score,
           min((high.correct_so_far - low.correct_so_far + low.correct)
               / (high.labels_so_far - low.labels_so_far + low.labels))
           OVER (PARTITION BY low.confidence_score ORDER BY high.confidence_score DESC) AS lowest
    FROM running low JOIN running high ON low.confidence_score <= high.confidence_score
)
SELECT confidence_score, labels, correct, max(lowest) AS calibrated
FROM tallies JOIN ranges USING (confidence_score) GROUP BY ALL
