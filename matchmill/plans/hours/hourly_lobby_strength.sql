-- The ladder points that players had when their match began, by hour.
WITH rated AS (
    SELECT match_id, started, summoner_puuid, first(leaguepoints ORDER BY retrivetime DESC, leaguepoints DESC) AS points
    FROM {{matches_mart}} mart
    JOIN {{whole_matches}} games USING (match_id)
    LEFT JOIN (FROM raw_players WHERE queue = 'RANKED_SOLO_5x5') solo
        ON summonerpuuid = summoner_puuid AND retrivetime <= started AND retrivetime >= started - INTERVAL 7 DAY
    GROUP BY ALL
), lobbies AS (
    SELECT match_id, started, count(*) AS seats, count(points) AS known, sum(points) AS total,
        max(points) - min(points) AS spread
    FROM rated
    GROUP BY ALL
)
SELECT hour(started) AS game_start_hour, count(*) AS matches,
    sum(seats)::BIGINT AS player_rows, sum(known)::BIGINT AS rated_rows,
    sum(total) / sum(known) AS avg_points, avg(spread) FILTER (known > 1) AS avg_spread
FROM lobbies
GROUP BY ALL
