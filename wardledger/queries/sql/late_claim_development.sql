-- uses: clean_claims
WITH arrivals AS (
    SELECT strftime(c.admission_date, '%Y-%m') AS month,
        greatest(date_diff('month', c.admission_date, received_at::DATE), 0)::INTEGER AS lag_months,
        count(*) AS n_claims, coalesce(sum(c.charge_amount::DECIMAL(18, 2)), 0) AS amount
    FROM clean_claims c JOIN claims USING (row_seq)
    WHERE c.admission_date IS NOT NULL
    GROUP BY ALL
)
SELECT month, lag_months, n_claims, amount::DOUBLE AS charged,
    (sum(amount) OVER (PARTITION BY month ORDER BY lag_months))::DOUBLE AS charged_so_far,
    charged_so_far / nullif(sum(amount) OVER (PARTITION BY month), 0)::DOUBLE AS share_known
FROM arrivals
