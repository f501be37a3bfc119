-- uses: monthly_totals
SELECT month_reporting, total_loans FROM monthly_totals
