-- The game statistics mart.
SELECT game_start_hour, lane,
    avg(kills) AS avg_kills, avg(deaths) AS avg_deaths, avg(assits) AS avg_assists,
    avg(duration_min) AS avg_game_length,
    avg(cs / duration_min) FILTER (duration_min > 0) AS avg_cs_min,
    avg(gold / duration_min) FILTER (duration_min > 0) AS avg_gold_min,
    avg(damage_dealt / duration_min) FILTER (duration_min > 0) AS avg_dmg_min,
    games_played
FROM {{matches_mart}} mart JOIN {{hourly_match_distribution}} hours ON hour(game_start_time) = game_start_hour
GROUP BY ALL
