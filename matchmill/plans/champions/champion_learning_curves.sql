-- Each champion's results by the number of the player's game with it, in doubling steps.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY summoner_puuid, champion ORDER BY game_start_time, match_id) AS number
    FROM {{matches_mart}}
    WHERE champion IS NOT NULL
)
SELECT champion, (2 ** floor(log2(number)))::BIGINT AS from_game, count(*) AS games, avg(win::INT) AS win_rate,
    sum(kills + assits) / greatest(1, sum(deaths)) AS kda,
    avg(cs / duration_min) FILTER (duration_min > 0) AS avg_cs_min
FROM numbered
GROUP BY ALL
