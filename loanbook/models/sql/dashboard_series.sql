-- uses: monthly_principal, monthly_loan_count, monthly_interest, monthly_loss, portfolio_risk
SELECT *
FROM monthly_principal
FULL JOIN monthly_loan_count USING (month_reporting)
FULL JOIN monthly_interest USING (month_reporting)
FULL JOIN monthly_loss USING (month_reporting)
FULL JOIN portfolio_risk USING (month_reporting)
