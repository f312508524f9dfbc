-- uses: clean_claims, clean_billing
WITH current_posting AS (
    SELECT * FROM clean_billing
    WHERE posted_at::DATE <= (SELECT max(admission_date) FROM clean_claims)
    QUALIFY row_number() OVER (
        PARTITION BY claim_id ORDER BY posted_at DESC, billing_status DESC NULLS LAST) = 1
), outstanding AS (
    SELECT *, (SELECT max(admission_date) FROM clean_claims) - discharge_date AS days
    FROM clean_claims LEFT JOIN current_posting USING (claim_id)
    WHERE payer_type IS NOT NULL AND (posted_at IS NULL OR billing_status IN ('Open', 'In Appeal'))
)
SELECT payer_type,
    CASE WHEN days IS NULL THEN 'unknown' WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60'
         WHEN days <= 90 THEN '61-90' ELSE '91+' END AS age_band,
    count(*) AS n_claims, count(*) - count(posted_at) AS n_unbilled,
    coalesce(sum(charge_amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_charged
FROM outstanding
GROUP BY ALL
