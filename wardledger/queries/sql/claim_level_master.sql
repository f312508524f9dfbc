-- uses: clean_claims, patient_attributes, clean_billing
WITH current_posting AS (
    SELECT * FROM clean_billing
    QUALIFY row_number() OVER (
        PARTITION BY claim_id ORDER BY posted_at DESC, billing_status DESC NULLS LAST,
            payment_delay_days DESC NULLS LAST, write_off_amount DESC NULLS LAST) = 1
)
SELECT c.* EXCLUDE (row_seq), p.* EXCLUDE (patient_id), b.billing_status,
    b.payment_delay_days, b.write_off_amount
FROM clean_claims c
LEFT JOIN patient_attributes p ON p.patient_id = c.patient_id
LEFT JOIN current_posting b ON b.claim_id = c.claim_id
