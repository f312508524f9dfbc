-- uses: clean_claims
WITH stays AS (
    SELECT *, admission_date - max(discharge_date) OVER (
        PARTITION BY patient_id ORDER BY admission_date, row_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS days_at_home
    FROM clean_claims
    WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL
), numbered AS (
    SELECT *, sum(if(days_at_home <= 30, 0, 1)) OVER (
        PARTITION BY patient_id ORDER BY admission_date, row_seq)::INTEGER AS episode_no
    FROM stays
)
SELECT
    patient_id,
    episode_no,
    min(admission_date) AS start_date,
    max(discharge_date) AS end_date,
    count(*) AS n_claims,
    coalesce(sum(charge_amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_charged,
    coalesce(sum(reimbursed_amt::DECIMAL(18, 2)), 0)::DOUBLE AS total_collected
FROM numbered
GROUP BY patient_id, episode_no
