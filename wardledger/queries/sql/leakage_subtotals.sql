-- uses: build_master
SELECT
    grouping(payer_type, department, admission_year)::INTEGER AS totalled,
    payer_type,
    department,
    admission_year,
    count(*) AS n_rows,
    count(*) FILTER (claim_denied = 1) AS n_denied,
    coalesce(sum(charge_amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_charged,
    coalesce(sum(revenue_gap::DECIMAL(18, 2)), 0)::DOUBLE AS total_gap,
    total_gap / nullif(total_charged, 0) * 100 AS leakage_pct
FROM build_master
GROUP BY CUBE (payer_type, department, admission_year)
HAVING count(*) > 0
