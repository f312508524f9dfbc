-- uses: kpi_cards, trend_series, ranked_bars, risk_factor_bars
SELECT 'cards' AS chart, title AS category, 'value' AS series, value, label FROM kpi_cards
UNION ALL SELECT 'trend', month, series, value, NULL FROM trend_series
UNION ALL SELECT chart, category, 'value', value, label FROM ranked_bars
UNION ALL SELECT 'risk', category, series, value, NULL FROM risk_factor_bars
