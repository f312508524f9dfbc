-- uses: build_master
WITH labelled AS (
    SELECT * FROM build_master
    WHERE readmit_30day IS NOT NULL AND age_group IS NOT NULL AND bmi_category IS NOT NULL
)
SELECT age_group, bmi_category, gender, count(*) AS n_claims,
    count(DISTINCT patient_id) AS n_patients, count(*) FILTER (readmit_30day = 1) AS n_readmits,
    n_readmits / n_claims AS readmit_rate,
    n_readmits / n_claims / (SELECT nullif(avg(readmit_30day), 0) FROM labelled) AS relative_rate
FROM labelled
GROUP BY age_group, bmi_category, gender
