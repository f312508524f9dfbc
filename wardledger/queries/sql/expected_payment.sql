SELECT row_seq, claim_id, fee, rate,
    (fee::DECIMAL(12, 2) * rate::DECIMAL(6, 2))::DOUBLE AS expected_amt,
    (fee::DECIMAL(12, 2) * rate::DECIMAL(6, 2) - reimbursed_amt::DECIMAL(16, 2))::DOUBLE
        AS shortfall
FROM claims LEFT JOIN procedure_fees USING (cpt_code) LEFT JOIN payer_rates USING (payer_type)
