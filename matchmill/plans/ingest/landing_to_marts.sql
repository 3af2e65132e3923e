-- The game statistics once the landed documents are among the raw rows, where they win ties.
WITH landed AS (FROM {{landed_participants}} WHERE lane <> ''),
imported AS (FROM raw_matches ANTI JOIN landed USING (summoner_puuid, match_id, retrieve_time))
SELECT * FROM (
    WITH raw_matches AS (FROM landed UNION ALL BY NAME FROM imported)
    SELECT * FROM {{game_statistics_mart}}
)
