-- uses: loan_lives, banded_loans
SELECT ifnull(b.score_band, 'all') AS score_band, ifnull(b.ltv_band, 'all') AS ltv_band, count(*) AS loans,
    count(first_default_month) AS defaulted, defaulted / loans AS default_rate,
    ifnull(sum(l.total_loss), 0) AS total_loss
FROM banded_loans b LEFT JOIN loan_lives l USING (loan_num)
GROUP BY CUBE (b.score_band, b.ltv_band)
HAVING loans > 0
