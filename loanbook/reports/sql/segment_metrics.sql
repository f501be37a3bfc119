-- uses: loan_month_panel, loan_master
SELECT month_reporting, dimension, ifnull(attribute, 'unknown') AS segment, count(*) AS loans,
    ifnull(sum(current_actual_upb), 0) AS total_upb, ifnull(sum(actual_loss), 0) AS total_loss,
    mean(curr_default) AS default_rate
FROM (SELECT * EXCLUDE (year) FROM loan_month_panel LEFT JOIN loan_master USING (loan_num))
UNPIVOT INCLUDE NULLS (attribute FOR dimension IN (
    property_state, loan_purpose, occupancy_status, property_type, channel, first_time_home_buyer_flag
))
GROUP BY ALL
