-- Each player's runs of games that start at most 90 minutes apart.
WITH flagged AS (
    SELECT *, game_start_time - INTERVAL 90 MINUTE
        > lag(game_start_time) OVER (PARTITION BY summoner_puuid ORDER BY game_start_time) AS opens
    FROM {{first_usable_copies}}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY summoner_puuid ORDER BY game_start_time) AS sitting
    FROM flagged
)
SELECT summoner_puuid, min(game_start_time) AS first_start, max(game_start_time) AS last_start,
    count(*) AS games, count(*) FILTER (win) AS wins, sum(duration_min) AS minutes_played
FROM numbered
GROUP BY summoner_puuid, sitting
