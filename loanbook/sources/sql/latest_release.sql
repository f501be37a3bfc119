WITH linked AS (
    SELECT poll_id, regexp_extract_all(html, 'download\.php\?f=historical_data_([0-9]{4}Q[0-9])', 1) AS quarters
    FROM download_pages
)
SELECT poll_id, ifnull(len(quarters), 0)::INT AS links,
    split_part(list_max(quarters), 'Q', 1).nullif('')::INT AS release_year,
    split_part(list_max(quarters), 'Q', 2).nullif('')::INT AS release_quarter
FROM linked
