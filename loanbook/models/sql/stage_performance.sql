-- uses: calendar_months
SELECT p.* REPLACE (
    month_end AS month_reporting,
    ifnull(modification_flag, 'N') AS modification_flag,
    nullif(eltv, 999) AS eltv
)
FROM raw_performance p LEFT JOIN calendar_months ON month_text = p.month_reporting
