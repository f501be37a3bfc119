-- uses: default_predictions
SELECT *, len([x FOR x IN [0.002, 0.005, 0.01, 0.02, 0.05, 0.1] IF prediction >= x])::INT AS risk_band
FROM default_predictions
