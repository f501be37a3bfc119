-- uses: actual_defaults, default_predictions
SELECT month_reporting, mean(curr_default) AS current_default_rate,
    mean(ever_bad_one_year_default) AS ever_bad_one_year_default_rate,
    mean(prediction) AS predicted_ever_bad_one_year_default_rate
FROM actual_defaults JOIN default_predictions USING (loan_num, month_reporting)
GROUP BY ALL
