WITH listed(table_name, column_name) AS (
    VALUES ('patients', 'age'), ('patients', 'bmi'),
        ('claims', 'length_of_stay'), ('claims', 'charge_amount'), ('claims', 'reimbursed_amt'),
        ('billing', 'payment_delay_days'), ('billing', 'write_off_amount')
), cells(of_column, value) AS (
    SELECT 'age', age::DOUBLE FROM patients
    UNION ALL SELECT 'bmi', bmi::DOUBLE FROM patients
    UNION ALL SELECT 'length_of_stay', length_of_stay::DOUBLE FROM claims
    UNION ALL SELECT 'charge_amount', charge_amount::DOUBLE FROM claims
    UNION ALL SELECT 'reimbursed_amt', reimbursed_amt::DOUBLE FROM claims
    UNION ALL SELECT 'payment_delay_days', payment_delay_days::DOUBLE FROM billing
    UNION ALL SELECT 'write_off_amount', write_off_amount::DOUBLE FROM billing
)
SELECT table_name, column_name, count(of_column) AS n_rows, n_rows - count(value) AS n_null,
    count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS std_value,
    quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.99) AS p99_value
FROM listed LEFT JOIN cells ON of_column = column_name
GROUP BY table_name, column_name
