-- uses: stage_origination, stage_performance
-- The patterns are the documented codes of each column.
WITH accepted(column_name, pattern) AS (VALUES
    ('loan_purpose', 'P|C|N|R'),
    ('occupancy_status', 'P|I|S'),
    ('channel', 'R|B|C|T'),
    ('property_type', 'SF|PU|CO|MH|CP'),
    ('prepay_penalty', 'Y|N'),
    ('zero_balance_code', '01|02|03|09|15|16|96'),
    ('modification_flag', 'Y|P|N'),
    ('payment_deferral', 'Y|P'),
    ('borrower_assistance_status_code', 'F|R|T'),
    ('current_delinquency_status', 'RA|[0-9]{1,3}')
), coded AS (
    SELECT loan_num, column_name, bad_value
    FROM stage_origination UNPIVOT (bad_value FOR column_name IN (
        loan_purpose, occupancy_status, channel, property_type, prepay_penalty
    ))
    UNION ALL
    SELECT loan_num, column_name, bad_value
    FROM stage_performance UNPIVOT (bad_value FOR column_name IN (
        zero_balance_code, modification_flag, payment_deferral, borrower_assistance_status_code,
        current_delinquency_status
    ))
)
SELECT column_name, bad_value, count(*) AS row_count, count(DISTINCT loan_num) AS loans
FROM coded JOIN accepted USING (column_name)
WHERE NOT regexp_full_match(bad_value, pattern)
GROUP BY ALL
