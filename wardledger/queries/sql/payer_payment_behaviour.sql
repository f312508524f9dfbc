-- uses: build_master
SELECT
    payer_type,
    billing_status,
    count(*) AS n_rows,
    count(*) / (sum(count(*)) OVER (PARTITION BY payer_type))::DOUBLE AS share,
    coalesce(sum(write_off_amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_write_offs,
    quantile_cont(payment_delay_days, 0.5) AS median_delay,
    quantile_cont(payment_delay_days, 0.9) AS p90_delay
FROM build_master
WHERE payer_type IS NOT NULL AND billing_status IS NOT NULL
GROUP BY payer_type, billing_status
