-- uses: scorecard_features
-- The numbers are the intercept and the weights of the standard scorecard.
SELECT loan_num, month_reporting,
    1 / (1 + exp(-list_sum([
        -2.82531915031764,
        if(assistance_status = 'R', 1.1300736179557895, 0),
        if(payment_deferral = 'Y', 0.7102330370749436, 0),
        if(prepay_penalty = 'Y', 0.2445560085700683, 0),
        if(cltv IS NULL, 0.6243996910665761, 0),
        if(credit_score <= 700, 0.342532931496905, 0),
        if(credit_score <= 750, 0.30011853258974325, 0),
        if(credit_score <= 800, 0.6754464719390741, 0),
        if(payment_ratio <= 0.04, 0.2275324032429015, 0),
        if(payment_ratio <= 0.06, 0.24891666097736245, 0),
        if(payment_ratio <= 0.11, 0.453543993793661, 0),
        if(delinquency_status <= 1, -1.7910298493949692, 0),
        if(num_borrowers <= 2, 0.6485398699883044, 0),
        if(max_delinquency_status_yoy <= 2, -1.86271968782344, 0),
        if(delinquency_status_2_count_yoy <= 1, -0.5157846201670598, 0)
    ])::DOUBLE)) AS prediction
FROM scorecard_features
