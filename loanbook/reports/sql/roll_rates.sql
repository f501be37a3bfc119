-- uses: consecutive_months
SELECT *, transitions / sum(transitions) OVER (PARTITION BY report_year, from_state) AS roll_rate
FROM (
    SELECT year(earlier.month_reporting)::INT AS report_year, earlier.loan_state AS from_state,
        later.loan_state AS to_state, count(*) AS transitions,
        ifnull(sum(earlier.current_actual_upb), 0) AS total_upb
    FROM consecutive_months
    GROUP BY ALL
)
