-- uses: loan_history
SELECT loan_num, month_reporting, current_delinquency_status, zero_balance_code, current_actual_upb, year,
    current_int_rate, actual_loss, zero_bal_removal_upb, modification_flag,
    remaining_months_to_legal_maturity, months_late, curr_default,
    CASE
        WHEN zero_balance_code IN ('02', '03', '09', '15') THEN 'liquidated'
        WHEN zero_balance_code = '01' THEN 'prepaid'
        WHEN zero_balance_code IS NOT NULL THEN 'removed'
        WHEN current_delinquency_status = 'RA' THEN 'reo'
        WHEN months_late IS NULL THEN 'unknown'
        ELSE ['current', 'late_30', 'late_60', 'late_90'][least(months_late, 3) + 1]
    END AS loan_state
FROM loan_history
QUALIFY row_number() OVER (
    PARTITION BY loan_num, month_reporting
    ORDER BY date DESC, current_delinquency_status DESC, zero_balance_code DESC, current_actual_upb DESC,
        year DESC, current_int_rate DESC, actual_loss DESC, zero_bal_removal_upb DESC, modification_flag DESC,
        remaining_months_to_legal_maturity DESC
) = 1
