-- The dashboard's figures for every subset of hour, lane and champion.
SELECT grouping(game_start_hour, lane, champion) AS rolled_up, game_start_hour, lane, champion,
    count(*) AS player_rows, count(DISTINCT match_id) AS matches, count(DISTINCT summoner_puuid) AS players,
    avg(win::INT) AS win_rate, avg(kills) AS avg_kills, avg(deaths) AS avg_deaths, avg(assits) AS avg_assists,
    avg(gold / duration_min) FILTER (duration_min > 0) AS avg_gold_min
FROM (SELECT *, hour(game_start_time) AS game_start_hour FROM {{matches_mart}})
GROUP BY CUBE (game_start_hour, lane, champion)
HAVING count(*) > 0
