SELECT year, count(*) AS num_exceptions
FROM raw_performance ANTI JOIN audit_performance USING (loan_num, month_reporting)
WHERE year IN (2013, 2014)
GROUP BY ALL
