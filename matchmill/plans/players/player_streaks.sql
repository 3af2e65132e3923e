-- Each player's runs of equal results.
WITH numbered AS (
    SELECT summoner_puuid, win, game_start_time,
        row_number() OVER (PARTITION BY summoner_puuid ORDER BY game_start_time, match_id) AS place,
        row_number() OVER (PARTITION BY summoner_puuid, win ORDER BY game_start_time, match_id) AS place_among_equal
    FROM {{matches_mart}}
), runs AS (
    SELECT summoner_puuid, win, count(*) AS size, min(game_start_time) AS began, min(place) AS first_place
    FROM numbered
    GROUP BY summoner_puuid, win, place - place_among_equal
)
SELECT summoner_puuid, sum(size)::BIGINT AS games, count(*) AS streaks,
    max(if(win, size, 0)) AS longest_wins, max(if(win, 0, size)) AS longest_losses,
    first(began ORDER BY size DESC, first_place) FILTER (win) AS longest_wins_start,
    arg_max(if(win, size, -size), first_place) AS current_streak
FROM runs
GROUP BY summoner_puuid
