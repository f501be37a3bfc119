-- uses: measured_sales
SELECT year(month_reporting)::INT AS report_year, zero_balance_code, count(*) AS liquidations,
    sum(zero_bal_removal_upb) AS removed_upb, sum(actual_loss) AS total_loss,
    -total_loss / removed_upb AS severity, median(-actual_loss / zero_bal_removal_upb) AS median_severity
FROM measured_sales
GROUP BY 1, 2
