SELECT year, count(*) AS num_exceptions
FROM raw_origination ANTI JOIN audit_origination USING (loan_num)
WHERE year IN (2013, 2014)
GROUP BY ALL
