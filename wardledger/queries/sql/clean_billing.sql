-- uses: kept_claims
SELECT * REPLACE (if(payment_delay_days < 0, 0, payment_delay_days) AS payment_delay_days)
FROM billing SEMI JOIN kept_claims USING (claim_id)
