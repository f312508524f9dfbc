-- uses: kept_claims
WITH repaired AS (
    SELECT * EXCLUDE (received_at, capped_charge, z_score) REPLACE (
        coalesce(k.icd10_primary, 'Z99.9') AS icd10_primary,
        if(k.discharge_date < k.admission_date, k.discharge_date, k.admission_date)
            AS admission_date,
        if(k.discharge_date < k.admission_date, k.admission_date, k.discharge_date)
            AS discharge_date,
        if(abs(k.discharge_date - k.admission_date) > 180, 180,
           abs(k.discharge_date - k.admission_date))::INTEGER AS length_of_stay,
        k.capped_charge AS charge_amount,
        least(k.reimbursed_amt, k.capped_charge) AS reimbursed_amt)
    FROM kept_claims k
)
SELECT *,
    round_even((charge_amount - reimbursed_amt) * 100, 0) / 100 AS revenue_gap,
    round_even(reimbursed_amt / nullif(charge_amount, 0) * 10000, 0) / 10000 AS collection_rate,
    year(admission_date)::INTEGER AS admission_year,
    month(admission_date)::INTEGER AS admission_month,
    left(admission_date::VARCHAR, 4) || 'Q' || quarter(admission_date) AS admission_quarter
FROM repaired
