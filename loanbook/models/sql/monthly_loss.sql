-- uses: monthly_totals
SELECT month_reporting, total_monthly_loss FROM monthly_totals WHERE total_monthly_loss IS NOT NULL
