-- uses: loan_month_panel
WITH open_loans AS (
    SELECT current_actual_upb AS b, current_int_rate / 1200 AS r, trunc(remaining_months_to_legal_maturity) AS n,
        if(r = 0, b / n, b * r / (1 - (1 + r) ^ (-n))) AS payment
    FROM loan_month_panel
    WHERE month_reporting = (SELECT max(month_reporting) FROM loan_month_panel)
        AND zero_balance_code IS NULL AND b > 0 AND current_int_rate BETWEEN 0 AND 100 AND n BETWEEN 1 AND 1200
), schedule AS (
    SELECT *, if(r = 0, b - (k - 1) * payment, payment * (1 - (1 + r) ^ (k - 1 - n)) / r) AS owed
    FROM (SELECT *, unnest(generate_series(1, n::INT)) AS k FROM open_loans)
)
SELECT k::INT AS months_ahead, count(*) AS loans, sum(owed) AS opening_upb, sum(owed * r) AS interest,
    sum(payment - owed * r) AS principal
FROM schedule
GROUP BY ALL
