-- Every snapshot row with the favourites among its account's earlier games.
WITH tallies AS (
    SELECT members.*, lane, champion,
        count(*) OVER (PARTITION BY summonerid, retrivetime, lane) AS in_lane,
        count(*) OVER (PARTITION BY summonerid, retrivetime, champion) AS with_champion
    FROM (SELECT DISTINCT * FROM raw_players) members
    JOIN {{matches_mart}} mart ON summoner_puuid = summonerpuuid AND game_start_time < retrivetime
)
SELECT summonerid, retrivetime, leauge, queue, summonerpuuid AS puuid, leaguepoints AS lp, count(*) AS games,
    first(lane ORDER BY in_lane DESC, lane) AS lane,
    first(champion ORDER BY with_champion DESC, champion NULLS LAST) AS champion,
    max(with_champion) AS games_played_with_champion
FROM tallies
GROUP BY ALL
