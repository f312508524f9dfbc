-- uses: clean_patients
SELECT patient_id, age, gender, state, insurance_type, bmi, has_diabetes, has_hypertension,
    is_smoker, is_high_risk, bmi_category, age_group
FROM clean_patients
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY row_seq) = 1
