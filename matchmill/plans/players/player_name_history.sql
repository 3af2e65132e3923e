-- Each account's runs of sightings under one name.
WITH sightings AS (
    SELECT puuid, seen, max(name) AS name
    FROM (
        SELECT summonerpuuid AS puuid, summonername AS name, retrivetime AS seen FROM raw_players
        UNION ALL
        SELECT summoner_puuid, summoner_name, retrieve_time FROM raw_matches
    )
    WHERE name <> ''
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY seen)
        - row_number() OVER (PARTITION BY puuid, name ORDER BY seen) AS run
    FROM sightings
)
SELECT puuid, name, min(seen) AS valid_from,
    lead(min(seen)) OVER (PARTITION BY puuid ORDER BY min(seen)) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS sightings
FROM numbered
GROUP BY puuid, name, run
