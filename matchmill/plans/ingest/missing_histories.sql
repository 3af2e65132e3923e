-- The unusable histories of the players of each run that has no snapshot.
WITH open_runs AS (
    SELECT *, (
        SELECT max(retrivetime) FROM raw_players p
        WHERE p.leauge = r.leauge AND p.queue = r.queue AND p.retrivetime < r.run_time
    ) AS retrivetime
    FROM {{run_windows}} r
    WHERE run_time NOT IN (SELECT retrivetime FROM raw_players)
), needed AS (
    SELECT DISTINCT run_id, summonerpuuid AS puuid, 'match-history/' || summonerpuuid || name_ending AS blob_name
    FROM open_runs JOIN raw_players USING (leauge, queue, retrivetime)
)
SELECT run_id, puuid, blob_name, if(landed_at IS NULL, 'absent', 'malformed') AS reason
FROM needed LEFT JOIN {{checked_history_blobs}} blobs USING (blob_name)
WHERE landed_at IS NULL OR blobs.reason IS NOT NULL
