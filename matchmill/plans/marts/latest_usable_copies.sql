-- The newest raw row with a lane per player and match.
SELECT * FROM raw_matches
WHERE lane <> ''
QUALIFY row_number() OVER (PARTITION BY summoner_puuid, match_id ORDER BY retrieve_time DESC) = 1
