-- uses: clean_claims
WITH stays AS (
    FROM clean_claims
    WHERE department IS NOT NULL AND admission_date IS NOT NULL AND discharge_date IS NOT NULL
), days AS (
    SELECT department,
        unnest(generate_series(min(admission_date), max(discharge_date), INTERVAL 1 DAY))::DATE
            AS census_date
    FROM stays GROUP BY department
)
SELECT d.department, census_date,
    count(*) FILTER (admission_date = census_date) AS n_admitted,
    count(*) FILTER (discharge_date = census_date) AS n_discharged,
    count(*) FILTER (discharge_date > census_date) AS n_stays,
    count(DISTINCT patient_id) FILTER (discharge_date > census_date) AS n_patients
FROM days d
LEFT JOIN stays s
    ON s.department = d.department AND census_date BETWEEN admission_date AND discharge_date
GROUP BY ALL
