-- uses: loan_history, stage_origination
WITH performing AS (
    SELECT *,
        max(months_late) OVER trailing_year AS worst,
        count(*) FILTER (months_late = 2) OVER trailing_year AS twice_late
    FROM loan_history
    WHERE month_reporting >= DATE '2021-01-31' AND curr_default = 0
    WINDOW trailing_year AS (
        PARTITION BY loan_num
        ORDER BY month_reporting, current_delinquency_status NULLS FIRST, current_actual_upb NULLS FIRST,
            borrower_assistance_status_code NULLS FIRST, payment_deferral NULLS FIRST
        ROWS 11 PRECEDING
    )
)
SELECT loan_num, month_reporting, borrower_assistance_status_code AS assistance_status, payment_deferral,
    prepay_penalty, cltv, credit_score, months_late AS delinquency_status, num_borrowers,
    (upb - current_actual_upb) / nullif(upb, 0) AS payment_ratio,
    worst AS max_delinquency_status_yoy, twice_late AS delinquency_status_2_count_yoy
FROM performing JOIN stage_origination USING (loan_num)
