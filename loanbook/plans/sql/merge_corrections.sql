WITH corrections AS (
    SELECT * FROM audit_performance a
    WHERE year IN (2013, 2014) AND loan_num IS NOT NULL AND month_reporting IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loan_num, month_reporting
        ORDER BY date DESC, current_actual_upb DESC, current_delinquency_status DESC, loan_age DESC,
            remaining_months_to_legal_maturity DESC, defect_settlement_date DESC, modification_flag DESC,
            zero_balance_code DESC, zero_balance_effective_date DESC, current_int_rate DESC,
            current_non_int_upb DESC, ddlpi DESC, mi_recoveries DESC, net_sale_proceeds DESC,
            non_mi_recoveries DESC, total_expenses DESC, legal_costs DESC,
            maintenance_and_preservation_costs DESC, taxes_and_insurance DESC, miscellaneous_expenses DESC,
            actual_loss DESC, cum_modification_cost DESC, step_modification_flag DESC, payment_deferral DESC,
            eltv DESC, zero_bal_removal_upb DESC, delinquent_accrued_int DESC, disaster_delinq_flag DESC,
            borrower_assistance_status_code DESC, curr_month_modification_cost DESC, curr_int_upb DESC,
            year DESC, quarter DESC
    ) = 1
)
SELECT * FROM raw_performance ANTI JOIN corrections USING (loan_num, month_reporting)
UNION ALL
SELECT * FROM corrections
