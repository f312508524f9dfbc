-- uses: clean_claims
SELECT a.row_seq, a.claim_id, a.patient_id, a.cpt_code, a.charge_amount, count(*) AS n_overlaps,
    min(b.row_seq) AS other_row_seq, min(b.row_seq) < a.row_seq AS is_repeat
FROM clean_claims a
JOIN clean_claims b ON b.patient_id = a.patient_id AND b.cpt_code = a.cpt_code
    AND b.row_seq <> a.row_seq
    AND b.admission_date <= a.discharge_date AND a.admission_date <= b.discharge_date
GROUP BY 1, 2, 3, 4, 5
