-- uses: clean_claims, patient_attributes, clean_billing
SELECT c.* EXCLUDE (row_seq), p.* EXCLUDE (patient_id),
    b.billing_status, b.payment_delay_days, b.write_off_amount
FROM clean_claims c
LEFT JOIN patient_attributes p ON p.patient_id = c.patient_id
LEFT JOIN clean_billing b ON b.claim_id = c.claim_id
