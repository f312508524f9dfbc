-- uses: build_master
SELECT
    payer_type,
    coalesce(sum(charge_amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_charged,
    coalesce(sum(reimbursed_amt::DECIMAL(18, 2)), 0)::DOUBLE AS total_collected,
    coalesce(sum(revenue_gap::DECIMAL(18, 2)), 0)::DOUBLE AS total_gap,
    round_even(sum(collection_rate::DECIMAL(18, 4))::DOUBLE
        / nullif(count(collection_rate), 0) * 100, 0) / 100 AS avg_collection,
    count(claim_id) AS n_claims,
    round_even(sum(claim_denied)::DOUBLE / nullif(count(claim_denied), 0) * 100, 0) / 100
        AS denial_rate,
    round_even(sum(payment_delay_days)::DOUBLE
        / nullif(count(payment_delay_days), 0) * 100, 0) / 100 AS avg_payment_delay,
    round_even(avg_collection * 100 * 10, 0) / 10 AS avg_collection_pct,
    round_even(denial_rate * 100 * 10, 0) / 10 AS denial_rate_pct,
    round_even(total_gap / nullif(total_charged, 0) * 100 * 10, 0) / 10 AS leakage_pct,
    row_number() OVER (ORDER BY total_gap DESC, payer_type)::INTEGER AS position
FROM build_master
WHERE payer_type IS NOT NULL
GROUP BY payer_type
