-- The match blobs that are not sound.
SELECT blob_name, landed_at, reason FROM {{checked_match_blobs}} WHERE reason IS NOT NULL
