-- uses: risk_factor_lift
SELECT
    CASE factor WHEN 'has_diabetes' THEN 'Diabetes' WHEN 'has_hypertension' THEN 'Hypertension'
        WHEN 'is_smoker' THEN 'Smoker' ELSE 'High Risk' END AS category,
    unnest(['Without', 'With']) AS series,
    unnest([rate_without, rate_with]) AS value
FROM risk_factor_lift
