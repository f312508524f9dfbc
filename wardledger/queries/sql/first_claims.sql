-- uses: dated_claims
SELECT * FROM dated_claims
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY row_seq) = 1
