-- uses: monthly_trend, revenue_by_dept, payer_leakage, denial_by_dept, denial_by_payer
-- uses: quarterly_trend, revenue_by_cpt, revenue_kpis
SELECT 'monthly_trend' AS section, *
FROM (SELECT month AS row_key, COLUMNS(* EXCLUDE (month))::DOUBLE FROM monthly_trend)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'revenue_by_dept' AS section, *
FROM (SELECT department AS row_key, COLUMNS(* EXCLUDE (department))::DOUBLE FROM revenue_by_dept)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'revenue_by_payer' AS section, *
FROM (SELECT payer_type AS row_key, COLUMNS(* EXCLUDE (payer_type))::DOUBLE FROM payer_leakage)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'denial_by_dept' AS section, *
FROM (SELECT department AS row_key, COLUMNS(* EXCLUDE (department))::DOUBLE FROM denial_by_dept)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'denial_by_payer' AS section, *
FROM (SELECT payer_type AS row_key, COLUMNS(* EXCLUDE (payer_type))::DOUBLE FROM denial_by_payer)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'quarterly_trend' AS section, *
FROM (SELECT quarter AS row_key, COLUMNS(* EXCLUDE (quarter))::DOUBLE FROM quarterly_trend)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'revenue_by_cpt' AS section, *
FROM (SELECT cpt_code AS row_key, COLUMNS(* EXCLUDE (cpt_code))::DOUBLE FROM revenue_by_cpt)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'revenue_kpis' AS section, *
FROM (SELECT 'all' AS row_key, COLUMNS(*)::DOUBLE FROM revenue_kpis)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_key))))
