-- Every cached account and every answer of the account service, with the reason against it.
WITH documents AS (
    SELECT lookup_by AS source, lookup_key AS key, fetched_at, lookup_id, http_status, payload FROM summoner_lookups
    UNION ALL
    SELECT 'cache', blob_name, landed_at, NULL, 200, payload FROM player_blobs
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM documents
)
SELECT source, key, fetched_at, lookup_id, payload,
    doc ->> 'puuid' AS puuid,
    try_cast(doc ->> 'summonerLevel' AS BIGINT) AS summoner_level,
    CASE
        WHEN http_status <> 200 THEN 'failed_fetch'
        WHEN doc IS NULL THEN 'not_json'
        WHEN (json_type(doc, '$.puuid') = 'VARCHAR' AND json_type(doc, '$.summonerLevel') IN ('BIGINT', 'UBIGINT')
            AND summoner_level IS NOT NULL) IS NOT TRUE THEN 'bad_shape'
    END AS reason
FROM parsed
