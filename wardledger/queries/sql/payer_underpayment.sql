-- uses: clean_claims
WITH priced AS (
    SELECT payer_type, cpt_code, fee::DECIMAL(12, 2) * rate::DECIMAL(6, 2) AS expected,
        reimbursed_amt::DECIMAL(16, 2) AS paid
    FROM clean_claims JOIN procedure_fees USING (cpt_code) JOIN payer_rates USING (payer_type)
    WHERE reimbursed_amt IS NOT NULL
)
SELECT payer_type, cpt_code, count(*) AS n_claims, sum(expected)::DOUBLE AS total_expected,
    sum(paid)::DOUBLE AS total_reimbursed, count(*) FILTER (paid < expected) AS n_underpaid,
    sum(greatest(expected - paid, 0))::DOUBLE AS total_shortfall
FROM priced
GROUP BY payer_type, cpt_code
