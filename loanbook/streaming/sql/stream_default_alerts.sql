-- uses: loan_history
SELECT loan_num, min(month_reporting) AS first_default_month,
    max(current_actual_upb) FILTER (place = 1) AS upb_at_default, max(place)::INT AS default_months
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY loan_num ORDER BY month_reporting) AS place
    FROM loan_history WHERE curr_default = 1
)
GROUP BY loan_num
