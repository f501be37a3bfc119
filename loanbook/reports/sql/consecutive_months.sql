-- uses: loan_month_panel
SELECT earlier, later
FROM loan_month_panel earlier JOIN loan_month_panel later
    ON later.loan_num = earlier.loan_num AND later.month_reporting = last_day(earlier.month_reporting + 1)
