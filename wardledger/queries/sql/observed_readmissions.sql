-- uses: clean_claims
SELECT c.row_seq, c.patient_id, c.discharge_date, c.readmit_30day,
    later.admission_date AS next_admission,
    (later.admission_date - c.discharge_date)::INTEGER AS days_to_next,
    if(days_to_next <= 30, 1, 0) AS observed,
    observed = c.readmit_30day AS agrees
FROM clean_claims c
ASOF LEFT JOIN clean_claims later
    ON later.patient_id = c.patient_id AND later.admission_date > c.discharge_date
WHERE c.discharge_date IS NOT NULL
