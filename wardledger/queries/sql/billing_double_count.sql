-- uses: clean_claims, clean_billing, build_master
WITH once AS (
    SELECT payer_type, count(*) AS n_claims, count(*) FILTER (postings IS NULL) AS n_unbilled,
        count(*) FILTER (postings > 1) AS n_multi_billed,
        coalesce(sum(charge_amount::DECIMAL(18, 2)), 0) AS charged,
        coalesce(sum(reimbursed_amt::DECIMAL(18, 2)), 0) AS collected
    FROM clean_claims
    LEFT JOIN (SELECT claim_id, count(*) AS postings FROM clean_billing GROUP BY 1) USING (claim_id)
    GROUP BY payer_type
), repeated AS (
    SELECT payer_type, count(*) AS n_master_rows,
        coalesce(sum(charge_amount::DECIMAL(18, 2)), 0) AS charged,
        coalesce(sum(reimbursed_amt::DECIMAL(18, 2)), 0) AS collected
    FROM build_master
    GROUP BY payer_type
)
SELECT payer_type, n_claims, n_unbilled, n_multi_billed, n_master_rows,
    once.charged::DOUBLE AS charged_once, once.collected::DOUBLE AS collected_once,
    (repeated.charged - once.charged)::DOUBLE AS charged_excess,
    (repeated.collected - once.collected)::DOUBLE AS collected_excess
FROM once JOIN repeated USING (payer_type)
