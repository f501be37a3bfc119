-- uses: latest_release
WITH newest AS (
    SELECT release_year, release_quarter
    FROM latest_release JOIN download_pages USING (poll_id)
    ORDER BY polled_at DESC, poll_id DESC
    LIMIT 1
)
SELECT year::INT AS year, if(year = release_year, release_quarter, 4) AS last_quarter
FROM (SELECT *, unnest(generate_series(2015, release_year)) AS year FROM newest) planned
WHERE NOT EXISTS (
    SELECT 1 FROM raw_origination o WHERE (o.year, o.quarter) >= (release_year, release_quarter)
)
