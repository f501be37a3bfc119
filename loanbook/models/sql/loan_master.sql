-- uses: stage_origination
SELECT * FROM stage_origination
WHERE loan_num IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_num
    ORDER BY date DESC, first_payment_month DESC, year DESC, quarter DESC, loan_term DESC, maturity_date DESC,
        amortization_type DESC, int_rate DESC, loan_purpose DESC, credit_score DESC, upb DESC, ltv DESC,
        cltv DESC, dti DESC, first_time_home_buyer_flag DESC, zip_code DESC, metropolitan_area DESC,
        property_state DESC, property_type DESC, occupancy_status DESC, num_units DESC, prop_val_method DESC,
        num_borrowers DESC, channel DESC, seller_name DESC, servicer_name DESC, mi_percentage DESC,
        mi_canc_indicator DESC, prepay_penalty DESC, int_only_indicator DESC, sup_conf_flag DESC,
        program_indicator DESC, ref_indicator DESC, pre_ref_loan_num DESC
) = 1
