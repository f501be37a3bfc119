-- uses: loan_history
SELECT loan_num, month_reporting, curr_default,
    if(month_reporting <= (SELECT max(month_reporting) - INTERVAL 12 MONTH FROM loan_history),
        max(curr_default) OVER year_ahead, NULL) AS ever_bad_one_year_default
FROM loan_history
WINDOW year_ahead AS (
    PARTITION BY loan_num ORDER BY month_reporting, curr_default ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING
)
