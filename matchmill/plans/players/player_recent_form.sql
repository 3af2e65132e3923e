-- Each player's form before every game.
SELECT summoner_puuid, match_id, row_number() OVER career AS game_number,
    avg(win::INT) OVER recent AS recent_win_rate,
    sum(kills + assits) OVER recent / greatest(1, sum(deaths) OVER recent) AS recent_kda,
    count(*) OVER last_week AS games_last_week,
    lag(game_start_time) OVER career AS previous_start
FROM {{matches_mart}}
WINDOW career AS (PARTITION BY summoner_puuid ORDER BY game_start_time, match_id),
    recent AS (
        PARTITION BY summoner_puuid ORDER BY game_start_time, match_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    ),
    last_week AS (
        PARTITION BY summoner_puuid ORDER BY game_start_time
        RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
