WITH sides AS (
    SELECT 'old' AS side, * EXCLUDE (quarter, date) FROM raw_origination
    UNION ALL SELECT 'new', * EXCLUDE (quarter, date) FROM audit_origination
), shared AS (
    SELECT * FROM sides
    WHERE year IN (2013, 2014) AND loan_num IS NOT NULL
    QUALIFY count(DISTINCT side) OVER (PARTITION BY loan_num) = 2
), texts AS (
    -- A negative zero equals zero, so it must print like one.
    SELECT if(COLUMNS(* EXCLUDE (year)) = '0', '0', ifnull(COLUMNS(* EXCLUDE (year))::VARCHAR, chr(0))) FROM shared
), one_sided AS (
    SELECT DISTINCT loan_num, column_name
    FROM texts UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (side, loan_num))))
    GROUP BY loan_num, column_name, value
    HAVING min(side) = max(side)
)
SELECT column_name, (SELECT count(DISTINCT loan_num) FROM shared) AS loans_compared,
    count(loan_num) AS loans_changed,
    count(loan_num) / nullif((SELECT count(DISTINCT loan_num) FROM shared), 0) AS changed_share
FROM (DESCRIBE raw_origination) LEFT JOIN one_sided USING (column_name)
WHERE column_name NOT IN ('loan_num', 'year', 'quarter', 'date')
GROUP BY column_name
