-- uses: kpi_snapshot, revenue_kpis
SELECT 'Total Claims' AS title, total_claims::DOUBLE AS value, format('{:,}', total_claims) AS label
FROM kpi_snapshot
UNION ALL
SELECT 'Revenue Collected', total_collected, printf('$%.2fM', total_collected / 1e6)
FROM revenue_kpis
UNION ALL
SELECT 'Revenue Gap', total_gap, printf('$%.2fM', total_gap / 1e6) FROM revenue_kpis
UNION ALL
SELECT '30-day Readmit', readmit_rate_pct, readmit_rate_pct || '%' FROM kpi_snapshot
