-- uses: first_patients, first_claims, kept_claims, clean_billing
WITH n AS (
    SELECT
        (SELECT count(*) FROM patients) AS raw_patients,
        (SELECT count(*) FROM first_patients) AS kept_patients,
        (SELECT count(*) FROM first_patients WHERE age IS NULL OR age < 18 OR age > 95) AS bad_age,
        (SELECT count(*) FROM first_patients WHERE bmi < 15 OR bmi > 60) AS bad_bmi,
        (SELECT count(*) FROM first_patients WHERE bmi IS NULL) AS null_bmi,
        (SELECT count(*) FROM first_patients WHERE state IS NULL) AS null_state,
        (SELECT count(*) FROM claims) AS raw_claims,
        (SELECT count(*) FROM first_claims) AS claim_ids,
        (SELECT count(*) FROM kept_claims) AS kept,
        (SELECT count(*) FROM kept_claims WHERE discharge_date < admission_date) AS inverted,
        (SELECT count(*) FROM kept_claims WHERE abs(z_score) > 4) AS outliers,
        (SELECT count(*) FROM kept_claims WHERE reimbursed_amt > capped_charge) AS overpaid,
        (SELECT count(*) FROM billing) - (SELECT count(*) FROM clean_billing) AS orphan_billing
)
SELECT unnest([
    (1, 'patients', 'Duplicate MRN', raw_patients - kept_patients, 'First registration kept'),
    (2, 'patients', 'Age outside [18,95]', bad_age, 'Replaced by the median age'),
    (3, 'patients', 'BMI outside [15.0,60.0]', bad_bmi, 'Moved to the nearer bound'),
    (4, 'patients', 'Null BMI', null_bmi, 'Filled with the median BMI'),
    (5, 'patients', 'Null state', null_state, 'Set to Unknown'),
    (6, 'patients', 'Total removed (dedup)', raw_patients - kept_patients,
        format('{:,} rows remain', kept_patients)),
    (7, 'claims', 'Duplicate claim_id', raw_claims - claim_ids, 'First submission kept'),
    (8, 'claims', 'No matching patient', claim_ids - kept, 'Removed'),
    (9, 'claims', 'Discharge before admission', inverted, 'Dates exchanged'),
    (10, 'claims', 'Charge outliers z>4.0', outliers, 'All charges capped at their 0.99 quantile'),
    (11, 'claims', 'Reimbursement > charge', overpaid, 'Lowered to the charge'),
    (12, 'claims', 'Total removed', raw_claims - kept, format('{:,} rows remain', kept)),
    (13, 'billing', 'No matching claim', orphan_billing, 'Removed')
]::STRUCT(seq INTEGER, table_name VARCHAR, check_name VARCHAR, n_affected BIGINT, action VARCHAR)[],
    recursive := true)
FROM n
