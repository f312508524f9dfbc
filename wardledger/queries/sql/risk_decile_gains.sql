-- uses: labelled_screenings
WITH numbered AS (
    SELECT *, (1 + 10 * (row_number() OVER (PARTITION BY tool ORDER BY risk DESC, screening_id) - 1)
        // count(*) OVER (PARTITION BY tool))::INTEGER AS decile
    FROM labelled_screenings
)
SELECT tool, decile, count(*) AS n_rows, sum(label)::BIGINT AS n_positive, avg(risk) AS mean_risk,
    avg(label) AS readmit_rate,
    sum(sum(label)) OVER (PARTITION BY tool ORDER BY decile)
        / nullif(sum(sum(label)) OVER (PARTITION BY tool), 0) AS captured_share
FROM numbered
GROUP BY tool, decile
