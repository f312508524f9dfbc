-- uses: build_master
WITH rates(factor, absent, present) AS (
    SELECT 'has_diabetes',
        coalesce(avg(readmit_30day::DOUBLE) FILTER (has_diabetes = 0), 0) * 100,
        coalesce(avg(readmit_30day::DOUBLE) FILTER (has_diabetes = 1), 0) * 100
    FROM build_master
    UNION ALL
    SELECT 'has_hypertension',
        coalesce(avg(readmit_30day::DOUBLE) FILTER (has_hypertension = 0), 0) * 100,
        coalesce(avg(readmit_30day::DOUBLE) FILTER (has_hypertension = 1), 0) * 100
    FROM build_master
    UNION ALL
    SELECT 'is_smoker',
        coalesce(avg(readmit_30day::DOUBLE) FILTER (is_smoker = 0), 0) * 100,
        coalesce(avg(readmit_30day::DOUBLE) FILTER (is_smoker = 1), 0) * 100
    FROM build_master
    UNION ALL
    SELECT 'is_high_risk',
        coalesce(avg(readmit_30day::DOUBLE) FILTER (is_high_risk = 0), 0) * 100,
        coalesce(avg(readmit_30day::DOUBLE) FILTER (is_high_risk = 1), 0) * 100
    FROM build_master
)
SELECT
    factor,
    round_even(absent * 100, 0) / 100 AS rate_without,
    round_even(present * 100, 0) / 100 AS rate_with,
    round_even((present - absent) / greatest(absent, 0.001) * 100 * 10, 0) / 10 AS lift_pct
FROM rates
