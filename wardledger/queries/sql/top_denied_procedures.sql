-- uses: clean_claims
WITH procedures AS (
    SELECT payer_type, cpt_code, count(claim_denied) AS n_claims,
        count(*) FILTER (claim_denied = 1) AS n_denied,
        coalesce(sum(charge_amount::DECIMAL(18, 2)) FILTER (claim_denied = 1), 0) AS denied
    FROM clean_claims
    WHERE payer_type IS NOT NULL AND cpt_code IS NOT NULL
    GROUP BY payer_type, cpt_code
)
SELECT payer_type,
    row_number() OVER (PARTITION BY payer_type ORDER BY denied DESC, cpt_code)::INTEGER AS position,
    cpt_code, n_claims, n_denied, n_denied / n_claims AS denial_rate, denied::DOUBLE
        AS denied_charges
FROM procedures
WHERE n_denied > 0
QUALIFY position <= 5
