-- uses: loan_master
-- Walks down from the loans that have no known predecessor. What it never reaches lies on or behind a cycle.
WITH RECURSIVE descent AS (
    SELECT loan_num, loan_num AS root_loan_num, 0 AS depth,
        if(pre_ref_loan_num IS NULL, 'origin', 'unknown_loan') AS chain_end
    FROM loan_master child ANTI JOIN loan_master parent ON child.pre_ref_loan_num = parent.loan_num
    UNION ALL
    SELECT child.loan_num, root_loan_num, depth + 1, chain_end
    FROM descent JOIN loan_master child ON child.pre_ref_loan_num = descent.loan_num
)
SELECT loan_num, root_loan_num, depth, ifnull(chain_end, 'cycle') AS chain_end
FROM loan_master LEFT JOIN descent USING (loan_num)
