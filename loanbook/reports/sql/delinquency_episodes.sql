-- uses: loan_month_panel
WITH delinquent AS (
    SELECT *, date_diff('month', lag(month_reporting) OVER in_time, month_reporting) IS DISTINCT FROM 1 AS begins
    FROM loan_month_panel
    WHERE months_late >= 1 OR current_delinquency_status = 'RA'
    WINDOW in_time AS (PARTITION BY loan_num ORDER BY month_reporting)
), spells AS (
    SELECT loan_num, min(month_reporting) AS start_month, max(month_reporting) AS end_month,
        count(*)::INT AS months, max(months_late) AS worst_months_late
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY loan_num ORDER BY month_reporting) AS spell FROM delinquent)
    GROUP BY loan_num, spell
)
SELECT spells.*,
    CASE
        WHEN ending.zero_balance_code IS NOT NULL THEN 'closed'
        WHEN sequel.months_late = 0 THEN 'cured'
        WHEN end_month = (SELECT max(month_reporting) FROM loan_month_panel) THEN 'open'
        ELSE 'unknown'
    END AS outcome
FROM spells
JOIN loan_month_panel ending ON ending.loan_num = spells.loan_num AND ending.month_reporting = end_month
LEFT JOIN loan_month_panel sequel
    ON sequel.loan_num = spells.loan_num AND sequel.month_reporting = last_day(end_month + 1)
