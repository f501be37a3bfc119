-- uses: latest_release
SELECT release_year, release_quarter, min(polled_at) AS first_seen_at, max(polled_at) AS last_seen_at,
    count(*) AS polls
FROM latest_release JOIN download_pages USING (poll_id)
WHERE release_year IS NOT NULL
GROUP BY ALL
