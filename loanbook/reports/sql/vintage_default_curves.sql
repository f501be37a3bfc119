-- uses: loan_lives
WITH ages AS (
    SELECT cohort, count(*) AS cohort_loans,
        unnest(generate_series(0, max(date_diff('month', first_month, last_month)))) AS age
    FROM loan_lives GROUP BY cohort
), happenings AS (
    SELECT cohort, date_diff('month', first_month, month_reporting) AS age, sum(actual_loss) AS loss,
        count(*) FILTER (month_reporting = first_default_month) AS fell
    FROM loan_month_panel JOIN loan_lives USING (loan_num) GROUP BY ALL
)
SELECT cohort AS year, age::INT AS months_on_book, cohort_loans, ifnull(fell, 0) AS new_defaults,
    sum(fell) OVER so_far / cohort_loans AS cumulative_default_rate,
    ifnull(sum(loss) OVER so_far, 0) AS cumulative_loss
FROM ages LEFT JOIN happenings USING (cohort, age)
WINDOW so_far AS (PARTITION BY cohort ORDER BY age)
