WITH published AS (
    SELECT year, month_reporting, count(DISTINCT loan_num) AS loans FROM raw_performance GROUP BY ALL
), loaded AS (
    SELECT year, month_reporting, count(DISTINCT loan_num) AS loans FROM audit_performance GROUP BY ALL
)
SELECT year, month_reporting, ifnull(published.loans, 0) AS production_loans,
    ifnull(loaded.loans, 0) AS audit_loans, audit_loans >= production_loans AS passed
FROM published FULL JOIN loaded USING (year, month_reporting)
WHERE year IN (2013, 2014) AND month_reporting IS NOT NULL
