WITH cells(table_name, column_name, value) AS (
    SELECT 'patients', 'gender', gender FROM patients
    UNION ALL SELECT 'patients', 'state', state FROM patients
    UNION ALL SELECT 'patients', 'insurance_type', insurance_type FROM patients
    UNION ALL SELECT 'claims', 'department', department FROM claims
    UNION ALL SELECT 'claims', 'payer_type', payer_type FROM claims
    UNION ALL SELECT 'claims', 'cpt_code', cpt_code FROM claims
    UNION ALL SELECT 'claims', 'icd10_primary', icd10_primary FROM claims
    UNION ALL SELECT 'billing', 'billing_status', billing_status FROM billing
)
SELECT table_name, column_name,
    row_number() OVER (whole ORDER BY count(*) DESC, value NULLS LAST) AS position,
    value, count(*) AS n_rows, count(*) / (sum(count(*)) OVER whole)::DOUBLE AS share
FROM cells
GROUP BY table_name, column_name, value
WINDOW whole AS (PARTITION BY table_name, column_name)
