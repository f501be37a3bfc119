-- uses: loan_month_panel
SELECT loan_num, min(month_reporting) AS first_month, max(month_reporting) AS last_month,
    count(*)::INT AS months_reported, min(month_reporting) FILTER (curr_default = 1) AS first_default_month,
    arg_max(loan_state, month_reporting) AS last_state, ifnull(sum(actual_loss), 0) AS total_loss,
    arg_min(year, month_reporting) AS cohort
FROM loan_month_panel
GROUP BY loan_num
