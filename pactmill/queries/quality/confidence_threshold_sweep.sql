-- Clauses, contracts and tiers under each cut-off.
WITH cut_offs AS (SELECT unnest([50, 60, 70, 80, 90]) AS threshold_pct),
per_path AS (
    SELECT threshold_pct, path, count(*) FILTER (confidence_score > threshold_pct / 100) AS kept,
           round(avg(confidence_score) FILTER (confidence_score > threshold_pct / 100), 9) AS mean
    FROM cut_offs, contract_elements GROUP BY ALL
)
SELECT threshold_pct, coalesce(sum(kept), 0)::BIGINT AS clauses,
       count(*) FILTER (kept > 0) AS contracts, count(*) FILTER (kept = 0) AS lost_contracts,
       count(*) FILTER (mean < 0.7) AS high_risk,
       count(*) FILTER (mean >= 0.7 AND mean < 0.85) AS medium_risk,
       count(*) FILTER (mean >= 0.85) AS low_risk
FROM cut_offs LEFT JOIN per_path USING (threshold_pct) GROUP BY ALL
