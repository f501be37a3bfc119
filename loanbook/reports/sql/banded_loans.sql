-- uses: loan_master
SELECT loan_num,
    CASE WHEN credit_score > 800 THEN 'above_800' WHEN credit_score > 750 THEN 'to_800'
        WHEN credit_score > 700 THEN 'to_750' WHEN credit_score <= 700 THEN 'to_700' ELSE 'unknown'
    END AS score_band,
    CASE WHEN ltv > 95 THEN 'above_95' WHEN ltv > 80 THEN 'to_95'
        WHEN ltv > 60 THEN 'to_80' WHEN ltv <= 60 THEN 'to_60' ELSE 'unknown'
    END AS ltv_band
FROM loan_master
