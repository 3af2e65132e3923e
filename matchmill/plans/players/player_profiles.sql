-- Each player's career.
SELECT summoner_puuid,
    first(summoner_name ORDER BY game_start_time DESC, match_id DESC) FILTER (summoner_name <> '') AS latest_name,
    count(*) AS games, count(*) FILTER (win) AS wins,
    min(game_start_time) AS first_game, max(game_start_time) AS last_game,
    count(DISTINCT champion) AS champions, sum(duration_min) / 60 AS hours_played,
    sum(kills + assits) / greatest(1, sum(deaths)) AS kda,
    avg((hour(game_start_time) < 8)::INT) AS night_share,
    (SELECT max(leaguepoints) FROM raw_players WHERE summonerpuuid = summoner_puuid) AS peak_lp
FROM {{matches_mart}}
GROUP BY summoner_puuid
