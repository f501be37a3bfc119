-- uses: banded_predictions
WITH cells AS (
    SELECT month_reporting, risk_band, count(*) AS n FROM banded_predictions GROUP BY ALL
), months AS (
    SELECT month_reporting, sum(n)::BIGINT AS observations, unnest(range(7)) AS risk_band
    FROM cells WHERE year(month_reporting) > 2021 GROUP BY month_reporting
), baseline AS (
    SELECT risk_band, sum(n) AS base FROM cells WHERE year(month_reporting) = 2021 GROUP BY ALL
), shares AS (
    SELECT month_reporting, observations, (ifnull(n, 0) + 0.5) / (observations + 3.5) AS a,
        (ifnull(base, 0)::DOUBLE + 0.5) / (SELECT ifnull(sum(base), 0)::DOUBLE + 3.5 FROM baseline) AS b
    FROM months LEFT JOIN cells USING (month_reporting, risk_band) LEFT JOIN baseline USING (risk_band)
)
SELECT month_reporting, observations, sum((a - b) * ln(a / b)) AS stability_index FROM shares GROUP BY ALL
