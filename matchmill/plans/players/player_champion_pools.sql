-- Each player's three most played champions.
WITH picks AS (
    SELECT *, count(*) OVER (PARTITION BY summoner_puuid) AS all_games,
        entropy(champion) OVER (PARTITION BY summoner_puuid) AS bits
    FROM {{matches_mart}}
    WHERE champion IS NOT NULL
)
SELECT summoner_puuid, row_number() OVER (PARTITION BY summoner_puuid ORDER BY count(*) DESC, champion) AS pool_rank,
    champion, count(*) AS games, count(*) / any_value(all_games) AS share, avg(win::INT) AS win_rate,
    max(game_start_time) AS last_played, any_value(bits) AS pool_entropy
FROM picks
GROUP BY summoner_puuid, champion
QUALIFY pool_rank <= 3
