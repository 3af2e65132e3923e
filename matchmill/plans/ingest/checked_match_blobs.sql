-- Every match blob with its parsed document and the reason against it, null if it is sound.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM match_blobs
), seated AS (
    SELECT *, json_extract(doc, '$.info.participants[*]') AS seats FROM parsed
), shaped AS (
    SELECT *,
        json_type(doc, '$.metadata.matchId') = 'VARCHAR'
        AND json_type(doc, '$.info.participants') = 'ARRAY'
        AND len(list_filter(
            json_extract(doc, ['$.info.gameCreation', '$.info.gameStartTimestamp', '$.info.gameDuration']),
            lambda n: json_type(n) IN ('BIGINT', 'UBIGINT') AND try_cast(n AS BIGINT) IS NOT NULL)) = 3
        AND len(seats) = len(list_filter(seats, lambda seat:
            json_type(seat, '$.puuid') = 'VARCHAR'
            AND json_type(seat, ['$.win', '$.gameEndedInSurrender']) = ['BOOLEAN', 'BOOLEAN']
            AND len(list_filter(
                json_extract(seat, ['$.kills', '$.deaths', '$.assists', '$.totalDamageDealtToChampions',
                    '$.totalDamageTaken', '$.goldEarned', '$.totalMinionsKilled', '$.neutralMinionsKilled',
                    '$.visionScore']),
                lambda n: json_type(n) IN ('BIGINT', 'UBIGINT') AND try_cast(n AS BIGINT) IS NOT NULL)) = 9
            AND list_has_all(['VARCHAR', 'NULL'],
                json_type(seat, ['$.summonerId', '$.summonerName', '$.championName', '$.teamPosition']))
            AND coalesce(json_type(seat, '$.challenges'), 'NULL') IN ('OBJECT', 'NULL')
            AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                json_type(seat, ['$.challenges.kda', '$.challenges.damagePerMinute',
                    '$.challenges.goldPerMinute', '$.challenges.visionScorePerMinute'])))) AS well_formed
    FROM seated
)
SELECT blob_name, landed_at, payload, doc, seats, doc ->> '$.metadata.matchId' AS match_id,
    CASE
        WHEN doc IS NULL THEN 'not_json'
        WHEN well_formed IS NOT TRUE THEN 'bad_shape'
        WHEN blob_name <> 'matches/' || (doc ->> '$.metadata.matchId') || '.json' THEN 'wrong_name'
        WHEN len(seats) = 0 THEN 'no_participants'
        WHEN list_unique(json_extract_string(doc, '$.info.participants[*].puuid')) < len(seats) THEN 'repeated_player'
    END AS reason
FROM shaped
