WITH RECURSIVE screened AS (
    SELECT row_seq, cpt_code, charge_amount, 0 AS round_no, 0::DOUBLE AS z_score
    FROM claims
    WHERE cpt_code IS NOT NULL AND charge_amount IS NOT NULL
    UNION ALL
    SELECT * FROM (
        SELECT row_seq, cpt_code, charge_amount, round_no + 1,
            (charge_amount - avg(charge_amount) OVER code)
                / nullif(stddev_samp(charge_amount) OVER code, 0) AS next_z
        FROM screened
        WHERE abs(z_score) <= 4
        WINDOW code AS (PARTITION BY cpt_code)
    )
    QUALIFY max(abs(next_z)) OVER (PARTITION BY cpt_code) > 4
)
SELECT * FROM screened WHERE abs(z_score) > 4
