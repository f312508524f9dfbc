-- uses: clean_claims
WITH history AS (SELECT c.*, received_at FROM clean_claims c JOIN claims USING (row_seq))
SELECT a.row_seq, a.patient_id, a.admission_date, count(h.row_seq) AS n_prior,
    count(DISTINCT h.department) AS n_prior_departments,
    coalesce(sum(h.length_of_stay), 0)::BIGINT AS prior_stay_days,
    coalesce(sum(h.charge_amount::DECIMAL(18, 2)), 0)::DOUBLE AS prior_charged,
    (a.admission_date - max(h.discharge_date))::INTEGER AS days_since_discharge
FROM clean_claims a
LEFT JOIN history h ON h.patient_id = a.patient_id AND h.received_at < a.admission_date
    AND h.discharge_date BETWEEN a.admission_date - 365 AND a.admission_date - 1
WHERE a.admission_date IS NOT NULL
GROUP BY 1, 2, 3
