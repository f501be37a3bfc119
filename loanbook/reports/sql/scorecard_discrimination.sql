-- uses: default_predictions, actual_defaults
-- The area under the curve is taken from the mid-ranks of the bad outcomes (Mann and Whitney).
WITH ranked AS (
    SELECT month_reporting, ever_bad_one_year_default AS bad,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank,
        sum(bad) OVER by_score / nullif(sum(bad) OVER month, 0)
            - sum(1 - bad) OVER by_score / nullif(sum(1 - bad) OVER month, 0) AS gap
    FROM default_predictions JOIN actual_defaults USING (loan_num, month_reporting)
    WHERE bad IS NOT NULL
    WINDOW month AS (PARTITION BY month_reporting),
        by_score AS (PARTITION BY month_reporting ORDER BY round(prediction, 9))
)
SELECT month_reporting, sum(bad)::BIGINT AS bads, count(*) - bads AS goods,
    (sum(bad * mid_rank) - bads * (bads + 1) / 2) / nullif(bads * goods, 0) AS auc, max(abs(gap)) AS ks
FROM ranked
GROUP BY month_reporting
