WITH RECURSIVE links AS (
    SELECT a.row_seq AS one, b.row_seq AS other FROM patients a JOIN patients b USING (patient_id)
    UNION
    SELECT a.row_seq, b.row_seq FROM patients a JOIN patients b USING (mrn)
), reached AS (
    SELECT row_seq, row_seq AS member FROM patients
    UNION
    SELECT row_seq, other FROM reached JOIN links ON one = member
)
SELECT r.row_seq, min(member) AS group_id, count(*) AS n_rows,
    count(DISTINCT patient_id) AS n_patient_ids, count(DISTINCT mrn) AS n_mrns
FROM reached r JOIN patients p ON p.row_seq = r.member
GROUP BY r.row_seq
