-- uses: build_master
WITH dated AS (FROM build_master WHERE admission_year IS NOT NULL),
numbers AS (
    FROM (
        SELECT admission_year, COLUMNS(['age', 'bmi', 'length_of_stay', 'charge_amount',
            'reimbursed_amt', 'revenue_gap', 'collection_rate', 'has_diabetes', 'has_hypertension',
            'is_smoker', 'is_high_risk', 'claim_denied', 'admission_month'])::DOUBLE
        FROM dated
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (admission_year))))
), cuts AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM numbers
          WHERE value IS NOT NULL GROUP BY feature)
), binned AS (
    SELECT admission_year, feature,
        if(value IS NULL, NULL, len(list_filter(cuts, lambda cut: cut < value)))::VARCHAR AS bin
    FROM numbers LEFT JOIN cuts USING (feature)
    UNION ALL
    FROM (SELECT admission_year, gender, payer_type, department, bmi_category, age_group FROM dated)
    UNPIVOT INCLUDE NULLS (bin FOR feature IN (COLUMNS(* EXCLUDE (admission_year))))
), sizes AS (SELECT admission_year, count(*) AS n FROM dated GROUP BY 1),
shares AS (
    SELECT feature, bin, a.admission_year, a.n AS n_rows, b.n AS n_previous,
        greatest(count(*) FILTER (r.admission_year = a.admission_year) / a.n, 0.0001) AS p,
        greatest(count(*) FILTER (r.admission_year = b.admission_year) / b.n, 0.0001) AS q
    FROM sizes a
    JOIN sizes b ON b.admission_year = a.admission_year - 1
    JOIN binned r ON r.admission_year BETWEEN b.admission_year AND a.admission_year
    GROUP BY 1, 2, 3, 4, 5
)
SELECT feature, admission_year, n_rows, n_previous, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL
