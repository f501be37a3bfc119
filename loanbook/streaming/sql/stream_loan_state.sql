-- uses: loan_history
SELECT loan_num, month_reporting, date, current_delinquency_status, zero_balance_code, current_actual_upb
FROM loan_history
QUALIFY row_number() OVER (
    PARTITION BY loan_num
    ORDER BY month_reporting DESC, date DESC, current_delinquency_status DESC, zero_balance_code DESC,
        current_actual_upb DESC
) = 1
