-- What the rows loaded from noon on 31 March 2024 do to the mart of the earlier ones.
WITH latest AS (
    SELECT *, retrieve_time >= TIMESTAMP '2024-03-31 12:00:00' AS is_new
    FROM raw_matches
    WHERE lane <> ''
    QUALIFY row_number() OVER (PARTITION BY summoner_puuid, match_id, is_new ORDER BY retrieve_time DESC) = 1
), mart AS (
    SELECT * EXCLUDE (retrieve_time, is_new) FROM latest WHERE NOT is_new
), batch AS (
    SELECT * EXCLUDE (retrieve_time, is_new) FROM latest WHERE is_new
)
SELECT batch.summoner_puuid, batch.match_id,
    CASE
        WHEN mart.lane IS NULL THEN 'insert'
        WHEN batch IS DISTINCT FROM mart THEN 'update'
        ELSE 'unchanged'
    END AS action,
    batch.game_start_time, mart.game_start_time AS old_game_start_time
FROM batch LEFT JOIN mart ON mart.summoner_puuid = batch.summoner_puuid AND mart.match_id = batch.match_id
