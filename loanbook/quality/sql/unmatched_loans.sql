SELECT loan_num, 'no_performance' AS problem, count(*) AS row_count, min(year) AS year
FROM raw_origination ANTI JOIN raw_performance USING (loan_num)
WHERE loan_num IS NOT NULL GROUP BY loan_num
UNION ALL
SELECT loan_num, 'no_origination', count(*), min(year)
FROM raw_performance ANTI JOIN raw_origination USING (loan_num)
WHERE loan_num IS NOT NULL GROUP BY loan_num
