-- uses: default_predictions
SELECT * FROM default_predictions
QUALIFY row_number() OVER (PARTITION BY loan_num ORDER BY month_reporting DESC, prediction DESC) = 1
