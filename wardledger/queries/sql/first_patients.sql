SELECT * FROM patients
QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY row_seq) = 1
