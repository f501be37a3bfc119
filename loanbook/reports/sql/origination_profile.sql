-- uses: loan_master
SELECT coalesce(year || 'Q' || quarter, year::VARCHAR, 'all') AS period, count(*) AS loans,
    sum(upb)::BIGINT AS total_upb, median(upb::DOUBLE) AS median_upb,
    sum(int_rate * upb) / sum(upb) FILTER (int_rate IS NOT NULL) AS weighted_rate,
    sum(credit_score * upb::DOUBLE) / sum(upb) FILTER (credit_score IS NOT NULL) AS weighted_score,
    sum(ltv * upb) / sum(upb) FILTER (ltv IS NOT NULL) AS weighted_ltv,
    sum(dti * upb) / sum(upb) FILTER (dti IS NOT NULL) AS weighted_dti
FROM loan_master
WHERE upb > 0
GROUP BY ROLLUP (year, quarter)
HAVING loans > 0
