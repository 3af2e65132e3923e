-- Each usable ranked history with each distinct match id in it.
SELECT DISTINCT * FROM (
    SELECT blob_name, landed_at, unnest(ids) AS match_id,
        regexp_extract(blob_name, '(?s)^match-history/(.+)-ranked-[0-9]{14}-[0-9]{14}\.json$', 1) AS puuid
    FROM {{checked_history_blobs}}
    WHERE reason IS NULL
)
WHERE puuid <> ''
