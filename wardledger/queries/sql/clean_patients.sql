-- uses: first_patients
WITH plausible AS (
    SELECT * REPLACE (
        CASE WHEN age BETWEEN 18 AND 95 THEN age END AS age,
        CASE WHEN bmi < 15 THEN 15 WHEN bmi > 60 THEN 60 ELSE bmi END AS bmi,
        upper(regexp_replace(gender, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS gender)
    FROM first_patients
), repaired AS (
    SELECT * REPLACE (
        coalesce(age, trunc(median(age) OVER ()))::INTEGER AS age,
        round_even(coalesce(bmi, median(bmi) OVER ()) * 10, 0) / 10 AS bmi,
        CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'Unknown' END AS gender,
        coalesce(state, 'Unknown') AS state,
        CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND registration_date >= '0001' THEN try_cast(registration_date AS DATE) END
            AS registration_date)
    FROM plausible
)
SELECT *,
    CASE WHEN 1 IN (has_diabetes, has_hypertension, is_smoker) OR age >= 65 THEN 1 ELSE 0 END
        AS is_high_risk,
    CASE WHEN bmi <= 18.5 THEN 'Underweight' WHEN bmi <= 25 THEN 'Normal'
         WHEN bmi <= 30 THEN 'Overweight' WHEN bmi > 30 THEN 'Obese' END AS bmi_category,
    CASE WHEN age <= 30 THEN '18-30' WHEN age <= 45 THEN '31-45' WHEN age <= 60 THEN '46-60'
         WHEN age <= 75 THEN '61-75' WHEN age > 75 THEN '76+' END AS age_group
FROM repaired
