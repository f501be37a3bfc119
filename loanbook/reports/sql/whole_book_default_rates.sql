-- uses: loan_month_panel
WITH looked_ahead AS (
    SELECT month_reporting, curr_default, curr_default = 0 AND zero_balance_code IS NULL AS is_at_risk,
        date_diff('month', month_reporting, max(month_reporting) OVER ()) >= 12 AS is_observed,
        EXISTS (
            SELECT 1 FROM loan_month_panel later
            WHERE later.loan_num = p.loan_num AND later.curr_default = 1
                AND date_diff('month', p.month_reporting, later.month_reporting) BETWEEN 1 AND 12
        ) AS falls
    FROM loan_month_panel p
)
SELECT month_reporting, count(*) AS loans, mean(curr_default) AS current_default_rate,
    count(*) FILTER (is_at_risk) AS at_risk,
    mean(falls::INT) FILTER (is_at_risk AND is_observed) AS one_year_default_rate
FROM looked_ahead
GROUP BY ALL
