WITH variety AS (
    SELECT loan_num, month_reporting, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (year, quarter, date) FROM raw_performance)
    GROUP BY ALL
)
SELECT loan_num, month_reporting, count(*) AS row_count, versions,
    min(date) AS first_load_date, max(date) AS last_load_date
FROM raw_performance JOIN variety USING (loan_num, month_reporting)
GROUP BY ALL
HAVING row_count > 1
