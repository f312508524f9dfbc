-- uses: readmit_by_dept, payer_summary, risk_factor_lift, monthly_revenue, kpi_snapshot
SELECT 'readmit_by_dept' AS section, *
FROM (SELECT department AS row_key, COLUMNS(* EXCLUDE (department))::DOUBLE FROM readmit_by_dept)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'revenue_by_payer' AS section, *
FROM (SELECT payer_type AS row_key, COLUMNS(* EXCLUDE (payer_type))::DOUBLE FROM payer_summary)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'risk_factor_readmit' AS section, *
FROM (SELECT factor AS row_key, COLUMNS(* EXCLUDE (factor))::DOUBLE FROM risk_factor_lift)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'monthly_revenue' AS section, *
FROM (SELECT month AS row_key, COLUMNS(* EXCLUDE (month))::DOUBLE FROM monthly_revenue)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_key))))
UNION ALL
SELECT 'kpi_snapshot' AS section, *
FROM (SELECT 'all' AS row_key, COLUMNS(*)::DOUBLE FROM kpi_snapshot)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_key))))
