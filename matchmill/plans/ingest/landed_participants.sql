-- One raw row per participant of each sound match blob.
SELECT
    seat ->> 'puuid' AS summoner_puuid,
    seat ->> 'summonerId' AS summoner_id,
    seat ->> 'summonerName' AS summoner_name,
    match_id,
    epoch_ms((doc ->> '$.info.gameCreation')::BIGINT) AS creation_time,
    epoch_ms((doc ->> '$.info.gameStartTimestamp')::BIGINT) AS game_start_time,
    (doc ->> '$.info.gameDuration')::BIGINT / 60 AS duration_min,
    seat ->> 'championName' AS champion,
    (seat ->> 'kills')::BIGINT AS kills,
    (seat ->> 'deaths')::BIGINT AS deaths,
    (seat ->> 'assists')::BIGINT AS assits,
    (seat ->> '$.challenges.kda')::DOUBLE AS kda,
    seat ->> 'teamPosition' AS lane,
    (seat ->> 'totalDamageDealtToChampions')::BIGINT AS damage_dealt,
    (seat ->> '$.challenges.damagePerMinute')::DOUBLE AS damage_per_min,
    (seat ->> 'totalDamageTaken')::BIGINT AS damage_taken,
    (seat ->> 'goldEarned')::BIGINT AS gold,
    (seat ->> '$.challenges.goldPerMinute')::DOUBLE AS gold_per_min,
    (seat ->> 'win')::BOOLEAN AS win,
    (seat ->> 'totalMinionsKilled')::BIGINT + (seat ->> 'neutralMinionsKilled')::BIGINT AS cs,
    (seat ->> 'visionScore')::BIGINT AS vision_score,
    (seat ->> '$.challenges.visionScorePerMinute')::DOUBLE AS vision_score_per_min,
    (seat ->> 'gameEndedInSurrender')::BOOLEAN AS surrender,
    landed_at AS retrieve_time
FROM (SELECT match_id, landed_at, doc, unnest(seats) AS seat FROM {{checked_match_blobs}} WHERE reason IS NULL)
