-- uses: calendar_months
SELECT year, month_end AS month_reporting,
    ifnull(sum(current_actual_upb) FILTER (published), 0) AS published_upb,
    ifnull(sum(current_actual_upb) FILTER (NOT published), 0) AS loaded_upb,
    count(DISTINCT loan_num) FILTER (published) AS published_loans,
    count(DISTINCT loan_num) FILTER (NOT published) AS loaded_loans,
    ifnull(sum(actual_loss) FILTER (published), 0) AS published_loss,
    ifnull(sum(actual_loss) FILTER (NOT published), 0) AS loaded_loss
FROM (SELECT *, true AS published FROM raw_performance UNION ALL SELECT *, false FROM audit_performance) p
JOIN calendar_months ON month_text = p.month_reporting
WHERE year IN (2013, 2014)
GROUP BY year, month_end
