-- uses: stage_performance
SELECT *,
    (ifnull(current_delinquency_status, '0') NOT IN ('0', '1', '2')
        OR ifnull(zero_balance_code, '') IN ('02', '03', '09', '15'))::INT AS curr_default,
    if(current_delinquency_status SIMILAR TO '[0-9]{1,3}', TRY_CAST(current_delinquency_status AS INT), NULL)
        AS months_late
FROM stage_performance
