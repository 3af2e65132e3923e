-- The pairs with five or more games on one team, beside each player's own record.
WITH seats AS (
    SELECT match_id, summoner_puuid, win, game_start_time,
        count(*) OVER (PARTITION BY summoner_puuid) AS games, sum(win::INT) OVER (PARTITION BY summoner_puuid) AS wins
    FROM {{two_sided_rows}}
)
SELECT a.summoner_puuid AS puuid_a, b.summoner_puuid AS puuid_b,
    count(*) FILTER (a.win = b.win) AS games_together,
    count(*) FILTER (a.win AND b.win) AS wins_together,
    count(*) FILTER (a.win <> b.win) AS games_against,
    max(greatest(a.game_start_time, b.game_start_time)) FILTER (a.win = b.win) AS last_together,
    a.games AS games_a, a.wins AS wins_a, b.games AS games_b, b.wins AS wins_b
FROM seats a JOIN seats b ON a.match_id = b.match_id AND a.summoner_puuid < b.summoner_puuid
GROUP BY ALL
HAVING games_together >= 5
