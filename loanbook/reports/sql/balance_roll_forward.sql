-- uses: loan_month_panel
WITH now AS (
    SELECT loan_num, month_reporting AS month_end, ifnull(current_actual_upb, 0) AS balance, zero_balance_code
    FROM loan_month_panel
), before AS (
    SELECT loan_num, last_day(month_end + 1) AS month_end, balance AS was FROM now
)
SELECT month_end AS month_reporting,
    sum(ifnull(was, 0)) AS opening_upb,
    sum(if(was IS NULL, ifnull(balance, 0), 0)) AS entered_upb,
    sum(if(balance > was, balance - was, 0)) AS increased_upb,
    sum(if(balance < was AND zero_balance_code IS NULL, was - balance, 0)) AS repaid_upb,
    sum(if(balance < was AND zero_balance_code IS NOT NULL, was - balance, 0)) AS closed_upb,
    sum(if(balance IS NULL, ifnull(was, 0), 0)) AS unreported_upb,
    sum(ifnull(balance, 0)) AS closing_upb
FROM calendar_months LEFT JOIN (now FULL JOIN before USING (loan_num, month_end)) USING (month_end)
WHERE month_end BETWEEN (SELECT min(month_end) FROM now) AND (SELECT max(month_end) FROM now)
GROUP BY ALL
