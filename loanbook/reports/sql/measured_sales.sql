-- uses: loan_month_panel
SELECT * FROM loan_month_panel
WHERE loan_state = 'liquidated' AND actual_loss IS NOT NULL AND zero_bal_removal_upb > 0
