-- uses: monthly_totals
SELECT month_reporting, total_current_upb FROM monthly_totals
