-- Each name and id on a ladder with its account: from the cache, else by name, else by id.
WITH questions AS (
    SELECT summoner_name, summoner_id,
        unnest([1, 2, 3]) AS preference,
        unnest(['cache', 'name', 'id']) AS source,
        unnest(['players/' || summoner_name || '_' || summoner_id || '.json', summoner_name, summoner_id]) AS key
    FROM (SELECT DISTINCT summoner_name, summoner_id FROM {{ladder_entries}})
)
SELECT summoner_name, summoner_id, coalesce(a.source, 'none') AS source, puuid, summoner_level
FROM questions q
LEFT JOIN (FROM {{checked_accounts}} WHERE reason IS NULL) a ON a.source = q.source AND a.key = q.key
QUALIFY row_number() OVER (
    PARTITION BY summoner_name, summoner_id ORDER BY puuid IS NULL, preference, fetched_at DESC, lookup_id DESC
) = 1
