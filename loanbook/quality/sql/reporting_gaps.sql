-- uses: loan_history
SELECT loan_num, month_reporting AS month_before,
    lead(month_reporting) OVER (PARTITION BY loan_num ORDER BY month_reporting) AS month_after,
    (date_diff('month', month_before, month_after) - 1)::INT AS missing_months
FROM loan_history
QUALIFY missing_months > 0
