-- Games on the solo ladder's counters against games collected, per snapshot.
WITH steps AS (
    SELECT leauge, retrivetime, summonerpuuid,
        lag(retrivetime) OVER past AS since, totalgames - lag(totalgames) OVER past AS rise
    FROM (SELECT DISTINCT * FROM raw_players WHERE queue = 'RANKED_SOLO_5x5')
    WINDOW past AS (PARTITION BY summonerid ORDER BY retrivetime)
), compared AS (
    SELECT *, (
        SELECT count(*) FROM {{matches_mart}}
        WHERE summoner_puuid = summonerpuuid AND game_start_time >= since AND game_start_time < retrivetime
    ) AS found
    FROM steps
    WHERE rise >= 0
)
SELECT leauge, retrivetime, count(*) AS players,
    sum(rise)::BIGINT AS ladder_games, sum(found)::BIGINT AS collected_games,
    count(*) FILTER (found < rise) AS players_short, sum(found) / nullif(sum(rise), 0) AS coverage
FROM compared
GROUP BY ALL
