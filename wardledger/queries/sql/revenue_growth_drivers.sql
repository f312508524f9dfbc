-- uses: build_master
WITH codes AS (
    SELECT payer_type, admission_year, cpt_code, count(*) AS n,
        sum(reimbursed_amt::DECIMAL(18, 2)) AS paid
    FROM build_master
    WHERE payer_type IS NOT NULL AND cpt_code IS NOT NULL AND admission_year IS NOT NULL
        AND reimbursed_amt IS NOT NULL
    GROUP BY ALL
), years AS (
    SELECT a.payer_type, a.admission_year, sum(a.n)::BIGINT AS n, sum(a.paid)::DOUBLE AS paid,
        coalesce(sum(a.n * (a.paid / a.n - b.paid / b.n)), 0) AS price
    FROM codes a
    LEFT JOIN codes b ON b.payer_type = a.payer_type AND b.cpt_code = a.cpt_code
        AND b.admission_year = a.admission_year - 1
    GROUP BY ALL
)
SELECT a.payer_type, a.admission_year, a.n AS n_rows, b.n AS n_previous, a.paid AS collected,
    b.paid AS collected_previous, (a.n - b.n) * b.paid / b.n AS volume_effect,
    a.price AS price_effect, a.paid - b.paid - a.price - volume_effect AS mix_effect
FROM years a
JOIN years b ON b.payer_type = a.payer_type AND b.admission_year = a.admission_year - 1
