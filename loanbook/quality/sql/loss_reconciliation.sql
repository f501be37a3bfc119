-- uses: stage_performance
SELECT loan_num, month_reporting, actual_loss,
    round(list_sum([0, net_sale_proceeds, mi_recoveries, non_mi_recoveries, total_expenses,
        -zero_bal_removal_upb, -delinquent_accrued_int]), 2) AS computed_loss,
    abs(computed_loss - actual_loss) < 0.005 AS loss_matches,
    abs(list_sum([0, legal_costs, maintenance_and_preservation_costs, taxes_and_insurance,
        miscellaneous_expenses, -total_expenses])) < 0.005 AS expenses_match
FROM stage_performance
WHERE actual_loss IS NOT NULL
