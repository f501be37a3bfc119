-- uses: loan_lives, banded_loans
WITH durations AS (
    SELECT score_band, first_default_month,
        date_diff('month', first_month, ifnull(first_default_month, last_month))::INT AS duration,
        count(*) OVER (PARTITION BY score_band ORDER BY duration DESC) AS at_risk
    FROM loan_lives JOIN banded_loans USING (loan_num)
)
SELECT score_band, duration, at_risk, count(first_default_month) AS defaults, count(*) - defaults AS censored,
    product(1 - defaults / at_risk) OVER (PARTITION BY score_band ORDER BY duration) AS survival
FROM durations
GROUP BY score_band, duration, at_risk
