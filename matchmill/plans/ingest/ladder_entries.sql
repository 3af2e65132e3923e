-- One row per entry of each usable ladder document.
SELECT run_id, entry ->> 'summonerName' AS summoner_name, entry ->> 'summonerId' AS summoner_id,
    (entry ->> 'leaguePoints')::BIGINT AS leaguepoints,
    (entry ->> 'wins')::BIGINT AS wins,
    (entry ->> 'losses')::BIGINT AS losses
FROM (SELECT run_id, unnest(entries) AS entry FROM {{checked_ladder_docs}} WHERE reason IS NULL)
