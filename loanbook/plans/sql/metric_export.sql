-- uses: monthly_interest, monthly_principal, monthly_loan_count, monthly_loss, portfolio_risk
SELECT 'portfolio_risk' AS table_name, month_reporting, column_name, 'double' AS column_type, metric_value
FROM portfolio_risk UNPIVOT INCLUDE NULLS (metric_value FOR column_name IN (
    current_default_rate, ever_bad_one_year_default_rate, predicted_ever_bad_one_year_default_rate
))
UNION ALL
SELECT 'monthly_interest', month_reporting, 'total_monthly_interest', 'double', total_monthly_interest
FROM monthly_interest
UNION ALL
SELECT 'monthly_principal', month_reporting, 'total_current_upb', 'double', total_current_upb
FROM monthly_principal
UNION ALL
SELECT 'monthly_loan_count', month_reporting, 'total_loans', 'bigint', total_loans FROM monthly_loan_count
UNION ALL
SELECT 'monthly_loss', month_reporting, 'total_monthly_loss', 'double', total_monthly_loss FROM monthly_loss
