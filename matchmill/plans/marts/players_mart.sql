-- The players mart.
WITH tallies AS (
    SELECT summoner_puuid AS puuid, lane, champion,
        count(*) OVER (PARTITION BY summoner_puuid, lane) AS in_lane,
        count(*) OVER (PARTITION BY summoner_puuid, champion) AS with_champion
    FROM {{matches_mart}}
), favourites AS (
    SELECT puuid,
        first(lane ORDER BY in_lane DESC, lane) AS lane,
        first(champion ORDER BY with_champion DESC, champion NULLS LAST) AS champion,
        max(with_champion) AS games
    FROM tallies
    GROUP BY puuid
)
SELECT puuid, summonername, lane, leaguepoints AS lp, wins, losses, winrate AS win_rate, champion,
    games * count(*) OVER (PARTITION BY puuid) AS games_played_with_champion
FROM {{latest_snapshot}} snapshot JOIN favourites ON puuid = summonerpuuid
