-- uses: build_master
WITH calendar AS (
    SELECT payer_type, department, unnest(generate_series(
        date_trunc('month', min(admission_date)), max(admission_date), INTERVAL 1 MONTH))
            AS first_day
    FROM build_master
    WHERE payer_type IS NOT NULL AND department IS NOT NULL
    GROUP BY payer_type, department
), months AS (
    SELECT c.payer_type, c.department, strftime(first_day, '%Y-%m') AS month,
        coalesce(sum(reimbursed_amt::DECIMAL(18, 2)), 0)::DOUBLE AS collected
    FROM calendar c
    LEFT JOIN build_master m ON m.payer_type = c.payer_type AND m.department = c.department
        AND date_trunc('month', admission_date) = first_day
    GROUP BY ALL
)
SELECT *,
    avg(collected) OVER (timeline ROWS 2 PRECEDING) AS rolling_avg_3m,
    (collected / nullif(lag(collected) OVER timeline, 0) - 1) * 100 AS mom_growth_pct,
    (collected / nullif(lag(collected, 12) OVER timeline, 0) - 1) * 100 AS yoy_growth_pct
FROM months
WINDOW timeline AS (PARTITION BY payer_type, department ORDER BY month)
