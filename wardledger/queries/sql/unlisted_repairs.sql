-- uses: clean_patients, clean_claims
SELECT 'patients' AS table_name, unnest(['gender_rewritten', 'date_blanked']) AS repair,
    unnest([
        count(*) FILTER (clean.gender IS DISTINCT FROM raw.gender),
        count(raw.registration_date) - count(clean.registration_date)
    ]) AS n_affected
FROM clean_patients clean JOIN patients raw USING (row_seq)
UNION ALL
SELECT 'claims',
    unnest(['date_blanked', 'stay_replaced', 'diagnosis_filled', 'charge_capped',
        'reimbursement_assumed']),
    unnest([
        count(*) FILTER (raw.admission_date IS NOT NULL AND clean.admission_date IS NULL
            OR raw.discharge_date IS NOT NULL AND clean.discharge_date IS NULL),
        count(*) FILTER (clean.length_of_stay IS DISTINCT FROM raw.length_of_stay),
        count(*) FILTER (clean.icd10_primary IS DISTINCT FROM raw.icd10_primary),
        count(*) FILTER (clean.charge_amount <> raw.charge_amount),
        count(clean.reimbursed_amt) - count(raw.reimbursed_amt)
    ])
FROM clean_claims clean JOIN claims raw USING (row_seq)
UNION ALL
SELECT 'billing', 'delay_raised', count(*) FILTER (payment_delay_days < 0)
FROM billing SEMI JOIN clean_claims USING (claim_id)
