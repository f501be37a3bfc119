WITH sides AS (
    SELECT 'old' AS side, * EXCLUDE (quarter, date) FROM raw_performance
    UNION ALL SELECT 'new', * EXCLUDE (quarter, date) FROM audit_performance
), texts AS (
    -- A negative zero equals zero, so it must print like one.
    SELECT if(COLUMNS(* EXCLUDE (year)) = '0', '0', ifnull(COLUMNS(* EXCLUDE (year))::VARCHAR, chr(0)))
    FROM sides
    WHERE year IN (2013, 2014) AND loan_num IS NOT NULL AND month_reporting IS NOT NULL
), one_sided AS (
    SELECT DISTINCT loan_num, month_reporting, column_name
    FROM texts UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (side, loan_num, month_reporting))))
    GROUP BY loan_num, month_reporting, column_name, value
    HAVING min(side) = max(side)
), places AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE raw_performance)
), kinds AS (
    SELECT loan_num, month_reporting,
        CASE WHEN max(side) = 'new' THEN 'added' WHEN min(side) = 'old' THEN 'removed' ELSE 'changed' END
            AS change_type
    FROM texts GROUP BY loan_num, month_reporting
)
SELECT loan_num, month_reporting, change_type,
    if(change_type = 'changed', string_agg(column_name, ',' ORDER BY place), NULL) AS changed_columns
FROM one_sided JOIN places USING (column_name) JOIN kinds USING (loan_num, month_reporting)
GROUP BY loan_num, month_reporting, change_type
