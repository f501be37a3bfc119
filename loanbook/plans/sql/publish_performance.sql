SELECT * FROM raw_performance WHERE year NOT IN (2013, 2014)
UNION ALL
SELECT * FROM audit_performance WHERE year IN (2013, 2014)
