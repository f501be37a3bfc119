-- uses: loan_month_panel
SELECT month_reporting, loan_state, count(*) AS loans, ifnull(sum(current_actual_upb), 0) AS total_upb,
    loans / sum(loans) OVER month AS loan_share, total_upb / nullif(sum(total_upb) OVER month, 0) AS upb_share
FROM loan_month_panel
GROUP BY month_reporting, loan_state
WINDOW month AS (PARTITION BY month_reporting)
