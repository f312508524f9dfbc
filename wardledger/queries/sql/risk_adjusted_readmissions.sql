-- uses: build_master
WITH stays AS (
    SELECT department, readmit_30day, avg(readmit_30day) OVER (
        PARTITION BY age_group, bmi_category, has_diabetes, has_hypertension, is_smoker) AS usual
    FROM build_master
    WHERE readmit_30day IS NOT NULL
)
SELECT department, count(*) AS n_claims, sum(readmit_30day)::BIGINT AS n_readmits,
    fsum(usual) AS expected_readmits,
    n_readmits / nullif(expected_readmits, 0) AS observed_over_expected
FROM stays
WHERE department IS NOT NULL
GROUP BY department
