-- uses: payer_leakage, readmit_by_dept, denial_by_dept
WITH bars(chart, category, metric) AS (
    SELECT 'payer_gap', payer_type, total_gap FROM payer_leakage
    UNION ALL SELECT 'dept_readmit', department, readmit_rate FROM readmit_by_dept
    UNION ALL SELECT 'dept_denial', department, denial_rate_pct FROM denial_by_dept
)
SELECT chart, category, coalesce(metric, 0) AS value,
    if(chart = 'payer_gap', printf('$%.2fM', value / 1e6), printf('%.1f%%', value)) AS label,
    row_number() OVER (PARTITION BY chart ORDER BY metric NULLS LAST, category)::INTEGER AS position
FROM bars
