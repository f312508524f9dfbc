SELECT 'patients' AS table_name, r.row_seq, r.mrn AS key_value, f.row_seq AS first_row_seq,
    r.occurrence,
    concat_ws(',',
        if(r.patient_id IS DISTINCT FROM f.patient_id, 'patient_id', NULL),
        if(r.name IS DISTINCT FROM f.name, 'name', NULL),
        if(r.age IS DISTINCT FROM f.age, 'age', NULL),
        if(r.gender IS DISTINCT FROM f.gender, 'gender', NULL),
        if(r.state IS DISTINCT FROM f.state, 'state', NULL),
        if(r.insurance_type IS DISTINCT FROM f.insurance_type, 'insurance_type', NULL),
        if(r.bmi IS DISTINCT FROM f.bmi, 'bmi', NULL),
        if(r.has_diabetes IS DISTINCT FROM f.has_diabetes, 'has_diabetes', NULL),
        if(r.has_hypertension IS DISTINCT FROM f.has_hypertension, 'has_hypertension', NULL),
        if(r.is_smoker IS DISTINCT FROM f.is_smoker, 'is_smoker', NULL),
        if(r.registration_date IS DISTINCT FROM f.registration_date, 'registration_date', NULL))
            AS changed_columns
FROM (
    SELECT *, row_number() OVER same AS occurrence, min(row_seq) OVER same AS first_seq
    FROM patients WINDOW same AS (PARTITION BY mrn ORDER BY row_seq)
) r
JOIN patients f ON f.row_seq = r.first_seq
WHERE r.occurrence > 1
UNION ALL
SELECT 'claims' AS table_name, r.row_seq, r.claim_id AS key_value, f.row_seq AS first_row_seq,
    r.occurrence,
    concat_ws(',',
        if(r.patient_id IS DISTINCT FROM f.patient_id, 'patient_id', NULL),
        if(r.department IS DISTINCT FROM f.department, 'department', NULL),
        if(r.icd10_primary IS DISTINCT FROM f.icd10_primary, 'icd10_primary', NULL),
        if(r.cpt_code IS DISTINCT FROM f.cpt_code, 'cpt_code', NULL),
        if(r.admission_date IS DISTINCT FROM f.admission_date, 'admission_date', NULL),
        if(r.discharge_date IS DISTINCT FROM f.discharge_date, 'discharge_date', NULL),
        if(r.length_of_stay IS DISTINCT FROM f.length_of_stay, 'length_of_stay', NULL),
        if(r.payer_type IS DISTINCT FROM f.payer_type, 'payer_type', NULL),
        if(r.charge_amount IS DISTINCT FROM f.charge_amount, 'charge_amount', NULL),
        if(r.reimbursed_amt IS DISTINCT FROM f.reimbursed_amt, 'reimbursed_amt', NULL),
        if(r.claim_denied IS DISTINCT FROM f.claim_denied, 'claim_denied', NULL),
        if(r.readmit_30day IS DISTINCT FROM f.readmit_30day, 'readmit_30day', NULL),
        if(r.attending_dept IS DISTINCT FROM f.attending_dept, 'attending_dept', NULL))
            AS changed_columns
FROM (
    SELECT *, row_number() OVER same AS occurrence, min(row_seq) OVER same AS first_seq
    FROM claims WINDOW same AS (PARTITION BY claim_id ORDER BY row_seq)
) r
JOIN claims f ON f.row_seq = r.first_seq
WHERE r.occurrence > 1
