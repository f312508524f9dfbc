-- uses: kept_claims
SELECT row_seq, claim_id, charge_amount, z_score, capped_charge
FROM kept_claims
WHERE abs(z_score) > 4
