-- Each partition of the raw tables after the first load and after both.
WITH loaded AS (
    SELECT 'players' AS table_name, date_trunc('day', retrivetime)::TIMESTAMP AS partition_start,
        summonerpuuid AS puuid, leaguepoints AS control, retrivetime AS load_time
    FROM raw_players
    UNION ALL
    SELECT 'matches', date_trunc('hour', game_start_time), summoner_puuid, kills, retrieve_time FROM raw_matches
)
SELECT after_load::BIGINT AS after_load, table_name, partition_start, count(*) AS row_count,
    count(DISTINCT puuid) AS puuids, sum(control)::BIGINT AS control_total, max(load_time) AS last_loaded
FROM (SELECT *, unnest(if(load_time < TIMESTAMP '2024-03-31 12:00:00', [1, 2], [2])) AS after_load FROM loaded)
GROUP BY ALL
