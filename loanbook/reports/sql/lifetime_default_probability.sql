-- uses: consecutive_months
WITH RECURSIVE shares AS MATERIALIZED (
    SELECT year, source, target, n / sum(n) OVER (PARTITION BY year, source) AS share
    FROM (
        SELECT earlier.year AS year, earlier.loan_state AS source, later.loan_state AS target, count(*) AS n
        FROM consecutive_months
        WHERE source IN ('current', 'late_30', 'late_60') AND target <> 'unknown'
        GROUP BY ALL
    )
), walk AS (
    SELECT year, start_state, 0 AS horizon, start_state AS source, 1::DOUBLE AS chance
    FROM (SELECT DISTINCT year, unnest(['current', 'late_30', 'late_60']) AS start_state FROM shares)
    UNION ALL
    SELECT year, start_state, horizon + 1, ifnull(target, source), sum(chance * ifnull(share, 1))
    FROM walk LEFT JOIN shares USING (year, source)
    WHERE horizon < 360
    GROUP BY ALL
)
SELECT year, start_state, horizon,
    sum(if(source IN ('late_90', 'reo', 'liquidated'), chance, 0)) AS default_probability,
    sum(if(source IN ('prepaid', 'removed'), chance, 0)) AS exit_probability
FROM walk
WHERE horizon IN (12, 36, 60, 120, 360)
GROUP BY ALL
