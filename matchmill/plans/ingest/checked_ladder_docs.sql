-- Every ladder document with its entries and the reason against it, null if it is usable.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM ladder_docs
), listed AS (
    SELECT *, json_extract(doc, '$.entries[*]') AS entries FROM parsed
)
SELECT run_id, payload, entries,
    CASE
        WHEN http_status <> 200 THEN 'failed_fetch'
        WHEN doc IS NULL THEN 'not_json'
        WHEN (json_type(doc, '$.entries') = 'ARRAY' AND len(entries) = len(list_filter(entries, lambda entry:
            json_type(entry, ['$.summonerId', '$.summonerName']) = ['VARCHAR', 'VARCHAR']
            AND len(list_filter(json_extract(entry, ['$.leaguePoints', '$.wins', '$.losses']),
                lambda n: json_type(n) IN ('BIGINT', 'UBIGINT') AND try_cast(n AS BIGINT) IS NOT NULL)) = 3
        ))) IS NOT TRUE THEN 'bad_shape'
    END AS reason
FROM listed
