SELECT * REPLACE (
    nullif(credit_score, 9999) AS credit_score,
    nullif(first_time_home_buyer_flag, '9') AS first_time_home_buyer_flag,
    nullif(mi_percentage, 999) AS mi_percentage,
    nullif(num_units, 99) AS num_units,
    nullif(occupancy_status, '9') AS occupancy_status,
    nullif(cltv, 999) AS cltv,
    nullif(dti, 999) AS dti,
    nullif(ltv, 999) AS ltv,
    nullif(channel, '9') AS channel,
    nullif(property_type, '99') AS property_type,
    nullif(zip_code, '00') AS zip_code,
    nullif(loan_purpose, '9') AS loan_purpose,
    nullif(num_borrowers, 99) AS num_borrowers,
    ifnull(sup_conf_flag, 'N') AS sup_conf_flag,
    ifnull(ref_indicator, 'N') AS ref_indicator,
    MAP {1: 'ACE', 2: 'Full Appr.', 3: 'Other Appr.', 4: 'ACE+PDR'}[prop_val_method] AS prop_val_method,
    nullif(nullif(mi_canc_indicator, '7'), '9') AS mi_canc_indicator
)
FROM raw_origination
