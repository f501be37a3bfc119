-- uses: split_lines
SELECT
    TRY_CAST(trunc(numbers[1]) AS INT) AS credit_score,
    texts[2] AS first_payment_month,
    texts[3] AS first_time_home_buyer_flag,
    texts[4] AS maturity_date,
    texts[5] AS metropolitan_area,
    numbers[6] AS mi_percentage,
    TRY_CAST(trunc(numbers[7]) AS INT) AS num_units,
    texts[8] AS occupancy_status,
    numbers[9] AS cltv,
    numbers[10] AS dti,
    TRY_CAST(trunc(numbers[11]) AS BIGINT) AS upb,
    numbers[12] AS ltv,
    numbers[13] AS int_rate,
    texts[14] AS channel,
    texts[15] AS prepay_penalty,
    texts[16] AS amortization_type,
    texts[17] AS property_state,
    texts[18] AS property_type,
    texts[19] AS zip_code,
    texts[20] AS loan_num,
    texts[21] AS loan_purpose,
    TRY_CAST(trunc(numbers[22]) AS INT) AS loan_term,
    TRY_CAST(trunc(numbers[23]) AS INT) AS num_borrowers,
    texts[24] AS seller_name,
    texts[25] AS servicer_name,
    texts[26] AS sup_conf_flag,
    texts[27] AS pre_ref_loan_num,
    texts[28] AS program_indicator,
    texts[29] AS ref_indicator,
    TRY_CAST(trunc(numbers[30]) AS INT) AS prop_val_method,
    texts[31] AS int_only_indicator,
    texts[32] AS mi_canc_indicator,
    year,
    quarter,
    DATE '2024-12-01' AS date
FROM split_lines
WHERE NOT is_performance
