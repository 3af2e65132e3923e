-- Each listed match with when its document landed.
SELECT match_id, first_listed_at, landed_at,
    CASE
        WHEN landed_at IS NULL THEN 'missing'
        WHEN landed_at < first_listed_at THEN 'cached'
        WHEN landed_at > first_listed_at + INTERVAL 6 HOUR THEN 'late'
        ELSE 'on_time'
    END AS status
FROM (SELECT match_id, min(landed_at) AS first_listed_at FROM {{listings}} GROUP BY match_id) listed
LEFT JOIN match_blobs ON blob_name = 'matches/' || match_id || '.json'
