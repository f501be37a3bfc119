-- uses: publish_performance, calendar_months
SELECT year, month_end AS month_reporting, sum(current_actual_upb) AS total_current_upb,
    count(DISTINCT loan_num) AS total_loans, sum(actual_loss) AS total_monthly_loss,
    year IN (2013, 2014) AS refreshed
FROM publish_performance p JOIN calendar_months ON month_text = p.month_reporting
GROUP BY year, month_end
