-- One row per match.
SELECT match_id, max(game_start_time) AS game_start_time, max(duration_min) AS duration_min,
    count(*) AS players, count(*) FILTER (win) AS winners, bool_or(surrender) AS surrender,
    sum(kills)::BIGINT AS total_kills,
    CASE WHEN players = 10 AND winners = 5 THEN sum(if(win, kills, -kills))::BIGINT END AS kill_gap,
    CASE WHEN players = 10 AND winners = 5 THEN sum(if(win, gold, -gold))::BIGINT END AS gold_gap,
    first(summoner_puuid ORDER BY damage_dealt DESC, summoner_puuid) AS top_damage_puuid,
    max(damage_dealt) / nullif(sum(damage_dealt), 0) AS top_damage_share
FROM {{matches_mart}}
GROUP BY match_id
