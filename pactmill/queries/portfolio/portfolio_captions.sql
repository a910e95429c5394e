-- The headline and explorer figures as display texts.
WITH figures AS (
    SELECT count(*) AS contracts, sum(total_elements)::BIGINT AS clauses,
           count(DISTINCT coalesce(contract_type, 'Unknown')) AS types,
           round(avg(avg_confidence) * 100, 1) AS mean,
           avg(round(avg_confidence * 100, 1)) FILTER (NOT isnan(avg_confidence)) AS shown_mean
    FROM contract_register
)
SELECT panel, label, coalesce(caption, '-') AS text
FROM figures, (VALUES
    ('headline', 'total_contracts', format('{:,}', contracts)),
    ('headline', 'total_clauses', format('{:,}', clauses)),
    ('headline', 'avg_confidence', if(isfinite(mean), printf('%.1f%%', mean), NULL)),
    ('explorer', 'contracts', format('{:,}', contracts)),
    ('explorer', 'total_clauses', format('{:,}', coalesce(clauses, 0))),
    ('explorer', 'contract_types', format('{:,}', types)),
    ('explorer', 'avg_confidence_pct', if(isfinite(shown_mean), printf('%.1f%%', shown_mean), NULL))
) captions(panel, label, caption)
