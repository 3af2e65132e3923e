-- The hourly lane statistics, rebuilt from scratch for every load date.
WITH states AS (
    SELECT load_date, game_start_time, lane, kills, deaths, cs, duration_min
    FROM (SELECT DISTINCT retrieve_time::DATE AS load_date FROM raw_matches) dates
    JOIN raw_matches ON retrieve_time::DATE <= load_date
    WHERE lane <> ''
    QUALIFY row_number() OVER (PARTITION BY load_date, summoner_puuid, match_id ORDER BY retrieve_time DESC) = 1
)
SELECT load_date, hour(game_start_time) AS game_start_hour, lane, count(*) AS player_rows,
    avg(kills) AS avg_kills, avg(deaths) AS avg_deaths, avg(cs / duration_min) FILTER (duration_min > 0) AS avg_cs_min
FROM states
GROUP BY ALL
