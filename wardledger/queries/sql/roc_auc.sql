-- uses: labelled_screenings
WITH ranked AS (
    SELECT tool, label,
        rank() OVER (PARTITION BY tool ORDER BY risk)
            + (count(*) OVER (PARTITION BY tool, risk) - 1) / 2 AS mid_rank
    FROM labelled_screenings
)
SELECT tool, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    round_even((sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) * 10000, 0) / 10000 AS auc
FROM ranked
GROUP BY tool
