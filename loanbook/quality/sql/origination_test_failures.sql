-- uses: stage_origination
SELECT 'not_null' AS test_name, 'loan_num' AS column_name, loan_num, year, quarter, date,
    NULL::DOUBLE AS bad_value
FROM stage_origination WHERE loan_num IS NULL
UNION ALL
SELECT 'unique', 'loan_num', loan_num, year, quarter, date, NULL
FROM stage_origination QUALIFY count(loan_num) OVER (PARTITION BY loan_num) > 1
UNION ALL
SELECT 'is_not_negative', 'int_rate', loan_num, year, quarter, date, int_rate
FROM stage_origination WHERE int_rate < 0
UNION ALL
SELECT 'is_positive', 'credit_score', loan_num, year, quarter, date, credit_score
FROM stage_origination WHERE credit_score <= 0
UNION ALL
SELECT 'is_positive', 'upb', loan_num, year, quarter, date, upb FROM stage_origination WHERE upb <= 0
