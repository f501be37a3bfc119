-- uses: stage_performance
SELECT month_reporting, sum(current_actual_upb) AS total_current_upb,
    count(DISTINCT loan_num) AS total_loans, sum(actual_loss) AS total_monthly_loss
FROM stage_performance
WHERE month_reporting IS NOT NULL
GROUP BY ALL
