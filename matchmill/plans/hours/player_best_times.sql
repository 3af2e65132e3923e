-- Each regular player's four hours of the day with the greatest lower Wilson bound of the win rate.
WITH games AS (
    SELECT summoner_puuid, win, hour(game_start_time) // 4 * 4 AS from_hour,
        count(*) OVER player AS all_games, avg(win::INT) OVER player AS overall_win_rate
    FROM {{matches_mart}}
    WHERE duration_min >= 5
    WINDOW player AS (PARTITION BY summoner_puuid)
), spans AS (
    SELECT summoner_puuid, from_hour, count(*) AS games, count(*) FILTER (win) AS wins, avg(win::INT) AS win_rate,
        if(wins = 0, 0, wins + 1.96 ** 2 / 2 - 1.96 * sqrt(wins * (1 - win_rate) + 1.96 ** 2 / 4))
            / (count(*) + 1.96 ** 2) AS win_rate_low,
        all_games, overall_win_rate
    FROM games
    WHERE all_games >= 20
    GROUP BY summoner_puuid, from_hour, all_games, overall_win_rate
)
SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY summoner_puuid ORDER BY win_rate_low DESC, from_hour) = 1
