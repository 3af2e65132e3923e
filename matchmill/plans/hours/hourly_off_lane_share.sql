-- The rows outside the player's most played lane, by hour.
WITH tallied AS (
    SELECT *, count(*) OVER (PARTITION BY summoner_puuid, lane) AS in_lane FROM {{matches_mart}}
), placed AS (
    SELECT *, lane <> first_value(lane) OVER (PARTITION BY summoner_puuid ORDER BY in_lane DESC, lane) AS is_off
    FROM tallied
)
SELECT hour(game_start_time) AS game_start_hour, count(*) AS player_rows,
    count(*) FILTER (is_off) AS off_lane_rows, avg(is_off::INT) AS off_lane_share,
    avg(win::INT) FILTER (NOT is_off) AS main_lane_win_rate, avg(win::INT) FILTER (is_off) AS off_lane_win_rate
FROM placed
GROUP BY ALL
