-- What each run with a landed ladder appends.
WITH runs AS (
    FROM {{run_windows}} WHERE run_id IN (SELECT run_id FROM ladder_docs)
), players AS (
    SELECT run_id, 'match-history/' || puuid || name_ending AS blob_name
    FROM {{ladder_entries}} entries
    JOIN {{resolve_player_ids}} accounts USING (summoner_name, summoner_id)
    JOIN runs USING (run_id)
    WHERE puuid IS NOT NULL
), listed AS (
    SELECT DISTINCT run_id, match_id, len(seats) AS participants
    FROM players
    JOIN {{listings}} listings USING (blob_name)
    LEFT JOIN (SELECT match_id, seats FROM {{checked_match_blobs}} WHERE reason IS NULL) sound USING (match_id)
)
SELECT run_id, window_start, window_end,
    if(run_id IN (SELECT run_id FROM players), 'ok', 'failed') AS status,
    (SELECT count(*) FROM players WHERE run_id = runs.run_id) AS player_rows,
    (SELECT count(*) FROM listed WHERE run_id = runs.run_id) AS match_ids,
    (SELECT count(participants) FROM listed WHERE run_id = runs.run_id) AS matches_loaded,
    coalesce((SELECT sum(participants) FROM listed WHERE run_id = runs.run_id), 0)::BIGINT AS match_rows
FROM runs
