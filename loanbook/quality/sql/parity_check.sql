-- uses: stage_origination
SELECT year, 'is_even' AS test_name, 'loan_term' AS column_name, count(loan_term) AS checked,
    count(*) FILTER (loan_term > 0 AND loan_term & 1 = 1) AS failures
FROM stage_origination GROUP BY year
UNION ALL
SELECT year, 'is_odd', 'num_units', count(num_units), count(*) FILTER (num_units & 1 = 0)
FROM stage_origination GROUP BY year
