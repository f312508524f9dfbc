-- uses: readmit_by_dept, payer_leakage, denial_by_dept, revenue_by_dept, revenue_by_cpt
SELECT 'dept_readmit' AS ranking, position, department AS category, readmit_rate AS value
FROM readmit_by_dept WHERE position <= 3
UNION ALL
SELECT 'payer_gap', position, payer_type, total_gap FROM payer_leakage WHERE position <= 3
UNION ALL
SELECT 'dept_denial', position, department, denial_rate_pct FROM denial_by_dept WHERE position <= 3
UNION ALL
SELECT 'dept_revenue', position, department, total_charged FROM revenue_by_dept WHERE position = 1
UNION ALL
SELECT 'procedure_revenue', position, cpt_code, total_revenue FROM revenue_by_cpt WHERE position = 1
