-- uses: banded_predictions, actual_defaults
SELECT year(month_reporting)::INT AS report_year, risk_band, count(*) AS observations,
    mean(prediction) AS mean_prediction, mean(ever_bad_one_year_default) AS actual_rate,
    mean((prediction - ever_bad_one_year_default) ^ 2) AS brier_score
FROM banded_predictions JOIN actual_defaults USING (loan_num, month_reporting)
WHERE ever_bad_one_year_default IS NOT NULL
GROUP BY ALL
