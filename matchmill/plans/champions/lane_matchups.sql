-- Each duel from both sides, by lane, champion and opponent.
WITH sides AS (FROM {{duel_sides}} WHERE champion IS NOT NULL)
SELECT a.lane, a.champion, b.champion AS opponent, count(*) AS games, count(*) FILTER (a.win) AS wins,
    avg(a.win::INT) AS win_rate,
    avg(a.gold - b.gold) AS avg_gold_lead, avg(a.cs - b.cs) AS avg_cs_lead, avg(a.kills - b.kills) AS avg_kill_lead
FROM sides a JOIN sides b ON a.match_id = b.match_id AND a.lane = b.lane AND a.win <> b.win
GROUP BY ALL
