SELECT * FROM raw_origination WHERE year NOT IN (2013, 2014)
UNION ALL
SELECT * FROM audit_origination WHERE year IN (2013, 2014)
