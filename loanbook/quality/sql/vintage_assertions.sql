WITH originated AS (
    SELECT year, quarter, count(loan_num) = count(*) AS filled,
        count(loan_num) = count(DISTINCT loan_num) AS loans_unique
    FROM audit_origination GROUP BY year, quarter
), reported AS (
    SELECT year, quarter, count(loan_num || month_reporting) = count(*) AS filled
    FROM audit_performance GROUP BY year, quarter
), strangers AS (
    SELECT year, quarter, count(loan_num) AS unknown_rows
    FROM audit_performance ANTI JOIN audit_origination USING (year, quarter, loan_num) GROUP BY year, quarter
), asserted AS (
    SELECT year, quarter, o.filled IS NOT NULL AND r.filled IS NOT NULL AS has_both,
        o.filled IS NOT false AND r.filled IS NOT false AS keys_filled,
        loans_unique IS NOT false AS loans_unique, ifnull(unknown_rows, 0) = 0 AS loans_known
    FROM originated o FULL JOIN reported r USING (year, quarter) LEFT JOIN strangers USING (year, quarter)
)
SELECT *, has_both AND keys_filled AND loans_unique AND loans_known AS passed FROM asserted
