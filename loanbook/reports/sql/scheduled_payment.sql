SELECT loan_num, int_rate / 1200 AS monthly_rate, upb * monthly_rate AS first_interest,
    if(loan_term BETWEEN 1 AND 1200 AND int_rate BETWEEN 0 AND 100,
        upb / list_sum([(1 + monthly_rate) ^ (-k) FOR k IN generate_series(1, least(loan_term, 1200))]),
        NULL) AS monthly_payment
FROM raw_origination
