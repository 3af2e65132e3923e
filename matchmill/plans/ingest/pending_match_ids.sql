-- The listed matches without a blob.
SELECT match_id, count(DISTINCT puuid) AS players, count(*) AS histories, min(landed_at) AS first_listed_at
FROM {{listings}}
WHERE 'matches/' || match_id || '.json' NOT IN (SELECT blob_name FROM match_blobs)
GROUP BY match_id
