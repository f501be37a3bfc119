-- uses: loan_interest_paid
SELECT month_reporting, sum(interest_paid) AS total_monthly_interest FROM loan_interest_paid GROUP BY ALL
