-- uses: labelled_screenings
WITH cuts AS (
    SELECT DISTINCT tool, risk, count(*) OVER at_least AS flagged,
        sum(label) OVER at_least AS caught, sum(label) OVER (PARTITION BY tool) AS positives
    FROM labelled_screenings
    WINDOW at_least AS (PARTITION BY tool ORDER BY risk DESC)
)
SELECT tool, risk AS threshold, flagged AS n_flagged, caught / flagged AS precision,
    caught / positives AS recall, 2 * caught / (flagged + positives) AS f1
FROM cuts
WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY tool ORDER BY f1 DESC, risk DESC) = 1
