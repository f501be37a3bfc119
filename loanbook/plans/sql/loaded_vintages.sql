-- uses: stage_performance
WITH originated AS (
    SELECT year, quarter, count(*) AS n, max(date) AS loaded,
        row_number() OVER (ORDER BY year DESC, quarter DESC) = 1 AS is_latest
    FROM raw_origination
    GROUP BY year, quarter
), reported AS (
    SELECT year, quarter, count(*) AS n, max(date) AS loaded, max(month_reporting) AS last_month
    FROM stage_performance
    GROUP BY year, quarter
)
SELECT year, quarter, ifnull(o.n, 0) AS origination_rows, ifnull(r.n, 0) AS performance_rows,
    greatest(o.loaded, r.loaded) AS last_load_date, last_month, ifnull(is_latest, false) AS is_latest
FROM originated o FULL JOIN reported r USING (year, quarter)
