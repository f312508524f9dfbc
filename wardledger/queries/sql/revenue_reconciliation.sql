-- uses: first_claims, kept_claims, clean_claims, build_master
WITH steps(step_no, step) AS (
    VALUES (1, 'raw claims'), (2, 'resubmissions dropped'), (3, 'orphans dropped'),
        (4, 'amounts repaired'), (5, 'repeated per billing row')
), amounts(of_step, charge, paid) AS (
    SELECT 1, charge_amount, reimbursed_amt FROM claims
    UNION ALL SELECT 2, charge_amount, reimbursed_amt FROM first_claims
    UNION ALL SELECT 3, charge_amount, reimbursed_amt FROM kept_claims
    UNION ALL SELECT 4, charge_amount, reimbursed_amt FROM clean_claims
    UNION ALL SELECT 5, charge_amount, reimbursed_amt FROM build_master
), totals AS (
    SELECT step_no, step, count(of_step) AS n_rows,
        coalesce(sum(charge::DECIMAL(18, 2)), 0) AS charged,
        coalesce(sum(paid::DECIMAL(18, 2)), 0) AS collected
    FROM steps LEFT JOIN amounts ON of_step = step_no
    GROUP BY step_no, step
)
SELECT step_no, step, n_rows, charged::DOUBLE AS total_charged,
    collected::DOUBLE AS total_collected,
    (charged - lag(charged) OVER (ORDER BY step_no))::DOUBLE AS charged_change,
    (collected - lag(collected) OVER (ORDER BY step_no))::DOUBLE AS collected_change
FROM totals
