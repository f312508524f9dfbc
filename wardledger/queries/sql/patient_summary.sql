-- uses: patient_attributes, clean_claims
SELECT
    patient_id,
    is_high_risk,
    count(row_seq) AS n_claims,
    count(*) FILTER (readmit_30day = 1) AS n_readmits,
    count(DISTINCT department) AS n_departments,
    coalesce(sum(length_of_stay), 0)::BIGINT AS total_stay_days,
    coalesce(sum(charge_amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_charged,
    coalesce(sum(revenue_gap::DECIMAL(18, 2)), 0)::DOUBLE AS total_gap,
    min(admission_date) AS first_admission,
    max(admission_date) AS last_admission
FROM patient_attributes LEFT JOIN clean_claims USING (patient_id)
GROUP BY patient_id, is_high_risk
