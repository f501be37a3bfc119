-- uses: stage_origination, stage_performance, actual_defaults, default_predictions, monthly_interest
-- uses: monthly_principal, monthly_loan_count, monthly_loss, portfolio_risk
WITH counted(model, failed) AS (
    SELECT 'stage_origination', MAP {
        'loan_num not_null': count(*) - count(loan_num),
        'loan_num unique': count(DISTINCT loan_num) FILTER (times > 1),
        'int_rate is_not_negative': count(*) FILTER (int_rate < 0),
        'credit_score is_positive': count(*) FILTER (credit_score <= 0),
        'upb is_positive': count(*) FILTER (upb <= 0)
    } FROM (SELECT *, count(*) OVER (PARTITION BY loan_num) AS times FROM stage_origination)
    UNION ALL SELECT 'stage_performance', MAP {
        'loan_num not_null': count(*) - count(loan_num),
        'month_reporting not_null': count(*) - count(month_reporting)
    } FROM stage_performance
    UNION ALL SELECT 'actual_defaults', MAP {
        'loan_num not_null': count(*) - count(loan_num),
        'curr_default accepted_values': count(*) FILTER (curr_default NOT IN (0, 1)),
        'ever_bad_one_year_default accepted_values_with_null':
            count(*) FILTER (ever_bad_one_year_default NOT IN (0, 1))
    } FROM actual_defaults
    UNION ALL SELECT 'default_predictions', MAP {
        'loan_num not_null': count(*) - count(loan_num),
        'prediction not_null': count(*) - count(prediction),
        'prediction is_valid_probability': count(*) FILTER (prediction NOT BETWEEN 0 AND 1)
    } FROM default_predictions
    UNION ALL SELECT 'monthly_interest', MAP {
        'month_reporting not_null': count(*) - count(month_reporting),
        'total_monthly_interest not_null': count(*) - count(total_monthly_interest),
        'total_monthly_interest is_not_negative': count(*) FILTER (total_monthly_interest < 0)
    } FROM monthly_interest
    UNION ALL SELECT 'monthly_principal', MAP {
        'month_reporting not_null': count(*) - count(month_reporting),
        'total_current_upb not_null': count(*) - count(total_current_upb),
        'total_current_upb is_positive': count(*) FILTER (total_current_upb <= 0)
    } FROM monthly_principal
    UNION ALL SELECT 'monthly_loan_count', MAP {
        'month_reporting not_null': count(*) - count(month_reporting),
        'total_loans not_null': count(*) - count(total_loans),
        'total_loans is_positive': count(*) FILTER (total_loans <= 0)
    } FROM monthly_loan_count
    UNION ALL SELECT 'monthly_loss', MAP {
        'month_reporting not_null': count(*) - count(month_reporting),
        'total_monthly_loss not_null': count(*) - count(total_monthly_loss),
        'total_monthly_loss is_negative_or_zero': count(*) FILTER (total_monthly_loss > 0)
    } FROM monthly_loss
    UNION ALL SELECT 'portfolio_risk', MAP {
        'current_default_rate not_null': count(*) - count(current_default_rate),
        'current_default_rate is_valid_probability': count(*) FILTER (current_default_rate NOT BETWEEN 0 AND 1),
        'ever_bad_one_year_default_rate is_valid_probability':
            count(*) FILTER (ever_bad_one_year_default_rate NOT BETWEEN 0 AND 1),
        'predicted_ever_bad_one_year_default_rate not_null':
            count(*) - count(predicted_ever_bad_one_year_default_rate),
        'predicted_ever_bad_one_year_default_rate is_valid_probability':
            count(*) FILTER (predicted_ever_bad_one_year_default_rate NOT BETWEEN 0 AND 1)
    } FROM portfolio_risk
)
SELECT model, split_part(test.key, ' ', 1) AS column_name, split_part(test.key, ' ', 2) AS test_name,
    test.value AS failures, test.value = 0 AS passed
FROM (SELECT model, unnest(map_entries(failed)) AS test FROM counted)
