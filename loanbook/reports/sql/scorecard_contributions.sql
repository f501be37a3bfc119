-- uses: scorecard_features
-- The rows of the list are the numbered conditions and the weights of the standard scorecard.
WITH terms AS (
    SELECT month_reporting, unnest([
        (1, 'assistance_status = R', assistance_status = 'R', 1.1300736179557895),
        (2, 'payment_deferral = Y', payment_deferral = 'Y', 0.7102330370749436),
        (3, 'prepay_penalty = Y', prepay_penalty = 'Y', 0.2445560085700683),
        (4, 'cltv is null', cltv IS NULL, 0.6243996910665761),
        (5, 'credit_score <= 700', credit_score <= 700, 0.342532931496905),
        (6, 'credit_score <= 750', credit_score <= 750, 0.30011853258974325),
        (7, 'credit_score <= 800', credit_score <= 800, 0.6754464719390741),
        (8, 'payment_ratio <= 0.04', payment_ratio <= 0.04, 0.2275324032429015),
        (9, 'payment_ratio <= 0.06', payment_ratio <= 0.06, 0.24891666097736245),
        (10, 'payment_ratio <= 0.11', payment_ratio <= 0.11, 0.453543993793661),
        (11, 'delinquency_status <= 1', delinquency_status <= 1, -1.7910298493949692),
        (12, 'num_borrowers <= 2', num_borrowers <= 2, 0.6485398699883044),
        (13, 'max_delinquency_status_yoy <= 2', max_delinquency_status_yoy <= 2, -1.86271968782344),
        (14, 'delinquency_status_2_count_yoy <= 1', delinquency_status_2_count_yoy <= 1, -0.5157846201670598)
    ]::STRUCT(term INT, condition VARCHAR, holds BOOLEAN, weight DOUBLE)[], recursive := true)
    FROM scorecard_features
)
SELECT month_reporting, term, condition, count(*) FILTER (holds) AS observations,
    mean(if(holds, 1, 0)) AS share, mean(if(holds, weight, 0)) AS mean_log_odds
FROM terms
GROUP BY ALL
