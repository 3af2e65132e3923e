-- The raw players rows of all landed ladders.
SELECT summoner_id AS summonerid, summoner_name AS summonername, leaguepoints, wins, losses,
    puuid AS summonerpuuid, summoner_level AS summonerlevel,
    wins / nullif(wins + losses, 0) AS winrate, wins + losses AS totalgames,
    leauge, queue, run_time AS retrivetime
FROM {{ladder_entries}} entries
JOIN {{resolve_player_ids}} accounts USING (summoner_name, summoner_id)
JOIN ingest_runs USING (run_id)
WHERE puuid IS NOT NULL
