-- uses: loan_lives, loan_interest_paid, loan_master
SELECT l.* EXCLUDE (cohort), upb AS original_upb,
    (SELECT ifnull(sum(interest_paid), 0) FROM loan_interest_paid i WHERE i.loan_num = l.loan_num)
        AS interest_paid
FROM loan_lives l LEFT JOIN loan_master USING (loan_num)
