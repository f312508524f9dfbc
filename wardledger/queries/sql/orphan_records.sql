-- uses: first_claims, kept_claims
SELECT 'claims' AS table_name, claim_id, patient_id AS parent_key,
    CASE WHEN patient_id IS NULL THEN 'null_key'
         WHEN patient_id IN (SELECT patient_id FROM patients) THEN 'parent_removed'
         ELSE 'unknown_key' END AS cause,
    charge_amount AS amount
FROM first_claims ANTI JOIN kept_claims USING (row_seq)
UNION ALL
SELECT 'billing', claim_id, claim_id,
    CASE WHEN claim_id IS NULL THEN 'null_key'
         WHEN claim_id IN (SELECT claim_id FROM claims) THEN 'parent_removed'
         ELSE 'unknown_key' END,
    write_off_amount
FROM billing ANTI JOIN kept_claims USING (claim_id)
