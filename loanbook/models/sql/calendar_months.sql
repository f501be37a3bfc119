-- Every valid reporting month, as the files write it and as its last day.
SELECT strftime(first_day, '%Y%m') AS month_text, last_day(first_day) AS month_end
FROM generate_series(DATE '1900-01-01', DATE '9999-12-01', INTERVAL 1 MONTH) AS months(first_day)
