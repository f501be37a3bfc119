-- uses: model_tests
WITH sizes(model, row_count, upstream) AS (
    SELECT 'stage_origination', count(*), []::VARCHAR[] FROM stage_origination
    UNION ALL SELECT 'stage_performance', count(*), [] FROM stage_performance
    UNION ALL SELECT 'actual_defaults', count(*), ['stage_performance'] FROM actual_defaults
    UNION ALL SELECT 'default_predictions', count(*), ['stage_origination', 'stage_performance']
        FROM default_predictions
    UNION ALL SELECT 'monthly_interest', count(*), ['stage_performance'] FROM monthly_interest
    UNION ALL SELECT 'monthly_principal', count(*), ['stage_performance'] FROM monthly_principal
    UNION ALL SELECT 'monthly_loan_count', count(*), ['stage_performance'] FROM monthly_loan_count
    UNION ALL SELECT 'monthly_loss', count(*), ['stage_performance'] FROM monthly_loss
    UNION ALL SELECT 'portfolio_risk', count(*),
        ['stage_origination', 'stage_performance', 'actual_defaults', 'default_predictions'] FROM portfolio_risk
), failed AS (
    SELECT model FROM model_tests WHERE NOT passed
)
SELECT model, row_count,
    (SELECT count(*) FROM failed f WHERE f.model = s.model)::INT AS failed_tests,
    NOT EXISTS (SELECT 1 FROM failed f WHERE f.model = s.model OR list_contains(upstream, f.model)) AS cleared
FROM sizes s
