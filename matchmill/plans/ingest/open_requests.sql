-- What the runs without a snapshot need and the lake cannot answer.
WITH open_runs AS (
    FROM {{run_windows}} runs ANTI JOIN raw_players ON run_time = retrivetime
), members AS (
    SELECT run_id, puuid, 'players/' || summoner_name || '_' || summoner_id || '.json' AS account,
        'match-history/' || puuid || name_ending AS blob_name
    FROM {{ladder_entries}} entries
    JOIN open_runs USING (run_id)
    JOIN {{resolve_player_ids}} accounts USING (summoner_name, summoner_id)
), usable AS (
    FROM {{checked_history_blobs}} WHERE reason IS NULL
), listed AS (
    SELECT run_id, 'matches/' || unnest(ids) || '.json' AS blob_name FROM members JOIN usable USING (blob_name)
), needs AS (
    SELECT 'ladder' AS kind, run_id::VARCHAR AS target, run_id
    FROM open_runs ANTI JOIN (FROM {{checked_ladder_docs}} WHERE reason IS NULL) USING (run_id)
    UNION ALL SELECT 'account', account, run_id FROM members WHERE puuid IS NULL
    UNION ALL SELECT 'history', blob_name, run_id FROM members ANTI JOIN usable USING (blob_name) WHERE puuid IS NOT NULL
    UNION ALL SELECT 'match', blob_name, run_id FROM listed ANTI JOIN match_blobs USING (blob_name)
)
SELECT kind, target, count(DISTINCT run_id) AS runs, min(run_id) AS first_run_id FROM needs GROUP BY ALL
