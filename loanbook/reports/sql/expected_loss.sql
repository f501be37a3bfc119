-- uses: measured_sales, default_predictions
WITH exposures AS (
    SELECT month_reporting, year, count(*) AS loans, sum(current_actual_upb) AS exposure,
        sum(probability * current_actual_upb) AS expected_default_upb
    FROM loan_month_panel
    JOIN (SELECT loan_num, month_reporting, mean(prediction) AS probability FROM default_predictions GROUP BY ALL)
        USING (loan_num, month_reporting)
    WHERE current_actual_upb > 0
    GROUP BY ALL
)
SELECT *, expected_default_upb * severity AS expected_loss
FROM (
    SELECT *, (
        SELECT -sum(actual_loss) / sum(zero_bal_removal_upb) FROM measured_sales s
        WHERE s.month_reporting <= e.month_reporting
    ) AS severity
    FROM exposures e
)
