-- uses: consecutive_months
SELECT later.year AS year, later.month_reporting AS month_reporting, count(*) AS loans,
    sum(earlier.current_actual_upb) AS opening_upb,
    sum(if(later.loan_state = 'prepaid', earlier.current_actual_upb, 0)) AS prepaid_upb,
    prepaid_upb / opening_upb AS monthly_rate, 1 - (1 - monthly_rate) ^ 12 AS annual_rate
FROM consecutive_months
WHERE earlier.current_actual_upb > 0 AND earlier.zero_balance_code IS NULL
GROUP BY 1, 2
