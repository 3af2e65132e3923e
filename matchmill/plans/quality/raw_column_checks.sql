-- Each rule on single raw rows with how many rows keep and break it.
WITH rules AS (
    SELECT 'raw.matches' AS source, unnest([
        'has_name', 'has_champion', 'has_known_lane', 'has_length', 'created_before_start', 'started_before_load',
        'gold_rate_agrees', 'damage_rate_agrees'
    ]) AS rule
    UNION ALL
    SELECT 'raw.players', unnest(['has_name', 'has_level', 'games_add_up', 'win_rate_agrees'])
), matches AS (
    SELECT 'raw.matches' AS source, retrieve_time AS loaded,
        coalesce(summoner_name, '') <> '' AS has_name,
        champion IS NOT NULL AS has_champion,
        coalesce(lane, '') IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY') AS has_known_lane,
        duration_min > 0 AS has_length,
        creation_time <= game_start_time AS created_before_start,
        game_start_time <= retrieve_time AS started_before_load,
        abs(gold_per_min - gold / minutes) <= 0.01 * (gold / minutes) AS gold_rate_agrees,
        abs(damage_per_min - damage_dealt / minutes) <= 0.01 * (damage_dealt / minutes) AS damage_rate_agrees
    FROM (SELECT *, nullif(duration_min, 0) AS minutes FROM raw_matches)
), players AS (
    SELECT 'raw.players' AS source, retrivetime AS loaded,
        coalesce(summonername, '') <> '' AS has_name,
        summonerlevel IS NOT NULL AS has_level,
        totalgames = wins + losses AS games_add_up,
        abs(winrate - wins / nullif(totalgames, 0)) <= 0.01 * (wins / nullif(totalgames, 0)) AS win_rate_agrees
    FROM raw_players
), verdicts AS (
    UNPIVOT (FROM matches UNION ALL BY NAME FROM players)
    ON COLUMNS(* EXCLUDE (source, loaded)) INTO NAME rule VALUE holds
)
SELECT source, rule, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS failed_rows,
    max(loaded) FILTER (NOT holds) AS last_failed_at
FROM rules LEFT JOIN verdicts USING (source, rule)
GROUP BY ALL
