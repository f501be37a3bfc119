-- uses: loan_history
WITH due AS MATERIALIZED (
    SELECT loan_num, month_reporting, months_late,
        row_number() OVER in_time AS place,
        lag(months_late, 1, 0) OVER in_time AS was_late,
        ifnull(lag(curr_int_upb) OVER in_time, curr_int_upb)
            * ifnull(lag(current_int_rate) OVER in_time, current_int_rate) / 1200 AS interest_due
    FROM loan_history
    WHERE months_late IS NOT NULL
    WINDOW in_time AS (
        PARTITION BY loan_num
        ORDER BY month_reporting, months_late, current_int_rate NULLS FIRST, curr_int_upb NULLS FIRST
    )
)
SELECT loan_num, month_reporting, months_late AS delinquency_status, interest_due,
    if(months_late > was_late, 0, sum(interest_due) OVER settled) AS interest_paid
FROM due
WINDOW settled AS (
    PARTITION BY loan_num ORDER BY place ROWS BETWEEN was_late PRECEDING AND months_late PRECEDING
)
