-- uses: split_lines
SELECT
    texts[1] AS loan_num,
    texts[2] AS month_reporting,
    numbers[3] AS current_actual_upb,
    texts[4] AS current_delinquency_status,
    numbers[5] AS loan_age,
    numbers[6] AS remaining_months_to_legal_maturity,
    texts[7] AS defect_settlement_date,
    texts[8] AS modification_flag,
    texts[9] AS zero_balance_code,
    texts[10] AS zero_balance_effective_date,
    numbers[11] AS current_int_rate,
    numbers[12] AS current_non_int_upb,
    texts[13] AS ddlpi,
    numbers[14] AS mi_recoveries,
    numbers[15] AS net_sale_proceeds,
    numbers[16] AS non_mi_recoveries,
    numbers[17] AS total_expenses,
    numbers[18] AS legal_costs,
    numbers[19] AS maintenance_and_preservation_costs,
    numbers[20] AS taxes_and_insurance,
    numbers[21] AS miscellaneous_expenses,
    numbers[22] AS actual_loss,
    numbers[23] AS cum_modification_cost,
    texts[24] AS step_modification_flag,
    texts[25] AS payment_deferral,
    numbers[26] AS eltv,
    numbers[27] AS zero_bal_removal_upb,
    numbers[28] AS delinquent_accrued_int,
    texts[29] AS disaster_delinq_flag,
    texts[30] AS borrower_assistance_status_code,
    numbers[31] AS curr_month_modification_cost,
    numbers[32] AS curr_int_upb,
    year,
    quarter,
    DATE '2024-12-01' AS date
FROM split_lines
WHERE is_performance
