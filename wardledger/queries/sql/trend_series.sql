-- uses: monthly_trend
SELECT month, unnest(['Charged', 'Collected', '3M Avg']) AS series,
    unnest([charge_amount, reimbursed_amt, rolling_avg_3m]) AS value
FROM monthly_trend
