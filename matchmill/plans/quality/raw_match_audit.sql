-- Each match with each rule that its latest rows break.
WITH latest AS (
    SELECT *, coalesce(lane IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY'), false) AS proper
    FROM raw_matches
    QUALIFY row_number() OVER (PARTITION BY summoner_puuid, match_id ORDER BY retrieve_time DESC) = 1
), verdicts AS (
    SELECT match_id, count(*) AS player_rows,
        count(*) <> 10 AS size,
        count(*) FILTER (win) <> 5 AS winners,
        NOT bool_and(proper) AS lane,
        count(DISTINCT (win, latest.lane)) FILTER (proper) < count(*) FILTER (proper) AS lane_twice,
        count(DISTINCT latest.champion) < count(*) AS champion,
        count(DISTINCT game_start_time) > 1 AS start,
        min(duration_min) = 0 AS duration,
        sum(if(win, latest.kills, 0)) > sum(if(win, 0, deaths))
            OR sum(if(win, 0, latest.kills)) > sum(if(win, deaths, 0)) AS kills
    FROM latest
    GROUP BY match_id
)
SELECT match_id, rule, player_rows
FROM verdicts UNPIVOT (broken FOR rule IN (size, winners, lane, lane_twice, champion, start, duration, kills))
WHERE broken
