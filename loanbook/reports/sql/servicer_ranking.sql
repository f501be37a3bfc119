-- uses: loan_month_panel, loan_master
WITH books AS (
    SELECT month_reporting, ifnull(nullif(trim(upper(servicer_name), ' '), ''), 'UNKNOWN') AS servicer,
        count(*) AS loans, round(sum(current_actual_upb), 2) AS total_upb, mean(curr_default) AS default_rate
    FROM loan_month_panel LEFT JOIN loan_master USING (loan_num)
    WHERE current_actual_upb > 0
    GROUP BY ALL
)
SELECT *, total_upb / nullif(sum(total_upb) OVER (PARTITION BY month_reporting), 0) AS upb_share,
    row_number() OVER (PARTITION BY month_reporting ORDER BY total_upb DESC, servicer)::INT AS servicer_rank
FROM books
QUALIFY servicer_rank <= 10
