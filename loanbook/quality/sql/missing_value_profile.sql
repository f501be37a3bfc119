-- uses: stage_origination, stage_performance
-- Staging either blanks values of a column or fills its nulls, never both, so counting values is enough.
WITH delivered AS (
    SELECT 'raw_origination' AS table_name, * FROM (
        SELECT year, count(*) AS row_count, count(COLUMNS(* EXCLUDE (year, quarter, date)))
        FROM raw_origination GROUP BY year
    ) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (year, row_count))))
    UNION ALL
    SELECT 'raw_performance', * FROM (
        SELECT year, count(*) AS row_count, count(COLUMNS(* EXCLUDE (year, quarter, date)))
        FROM raw_performance GROUP BY year
    ) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (year, row_count))))
), staged AS (
    SELECT 'raw_origination' AS table_name, * FROM (
        SELECT year, count(COLUMNS(* EXCLUDE (year))) FROM stage_origination GROUP BY year
    ) UNPIVOT (kept FOR column_name IN (COLUMNS(* EXCLUDE (year))))
    UNION ALL
    SELECT 'raw_performance', * FROM (
        SELECT year, count(COLUMNS(* EXCLUDE (year))) FROM stage_performance GROUP BY year
    ) UNPIVOT (kept FOR column_name IN (COLUMNS(* EXCLUDE (year))))
)
SELECT table_name, year, column_name, row_count, row_count - filled AS raw_nulls,
    greatest(filled - kept, 0) AS made_null, (raw_nulls + made_null) / row_count AS missing_share
FROM delivered JOIN staged USING (table_name, year, column_name)
