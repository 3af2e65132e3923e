-- The participants of sound blobs whose match has no raw row.
SELECT * FROM {{landed_participants}} WHERE match_id NOT IN (SELECT match_id FROM raw_matches)
