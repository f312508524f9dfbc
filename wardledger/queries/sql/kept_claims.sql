-- uses: first_claims, first_patients
SELECT *,
    CASE WHEN charge_amount IS NOT NULL THEN
        round_even(least(charge_amount, quantile_cont(charge_amount, 0.99) OVER ()) * 100, 0) / 100
    END AS capped_charge,
    (charge_amount - avg(charge_amount) OVER ()) / nullif(stddev_samp(charge_amount) OVER (), 0)
        AS z_score
FROM first_claims SEMI JOIN first_patients USING (patient_id)
