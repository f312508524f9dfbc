-- uses: labelled_screenings
SELECT
    tool,
    count(*) FILTER (label = 0 AND risk <= 0.5) AS tn,
    count(*) FILTER (label = 0 AND risk > 0.5) AS fp,
    count(*) FILTER (label = 1 AND risk <= 0.5) AS fn,
    count(*) FILTER (label = 1 AND risk > 0.5) AS tp,
    round_even(coalesce(tp / nullif(tp + fp, 0), 0) * 10000, 0) / 10000 AS precision,
    round_even(coalesce(tp / nullif(tp + fn, 0), 0) * 10000, 0) / 10000 AS recall,
    round_even(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) * 10000, 0) / 10000 AS f1,
    round_even((tp + tn) / count(*) * 10000, 0) / 10000 AS accuracy
FROM labelled_screenings
GROUP BY tool
