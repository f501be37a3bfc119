-- uses: flagged_performance, loan_master
SELECT month_reporting, ifnull(m.property_state, 'unknown') AS property_state, count(*) AS row_count,
    ifnull(sum(current_actual_upb), 0) AS total_upb,
    ifnull(sum(current_actual_upb) FILTER (curr_default = 1), 0) AS default_upb
FROM flagged_performance LEFT JOIN loan_master m USING (loan_num)
WHERE month_reporting IS NOT NULL
GROUP BY 1, 2
