-- uses: loan_month_panel
WITH modifications AS (
    SELECT loan_num, min(month_reporting) AS modified, unnest([6, 12, 24]) AS horizon
    FROM loan_month_panel WHERE modification_flag = 'Y' GROUP BY loan_num
), followed AS (
    SELECT *,
        date_diff('month', modified, (SELECT max(month_reporting) FROM loan_month_panel)) >= horizon AS seasoned,
        EXISTS (
            SELECT 1 FROM loan_month_panel p
            WHERE p.loan_num = m.loan_num AND curr_default = 1
                AND date_diff('month', modified, month_reporting) BETWEEN 1 AND horizon
        ) AS fell
    FROM modifications m
)
SELECT year(modified)::INT AS modification_year, horizon, count(*) FILTER (seasoned) AS loans,
    count(*) FILTER (seasoned AND fell) AS redefaults, redefaults / nullif(loans, 0) AS redefault_rate
FROM followed
GROUP BY 1, 2
