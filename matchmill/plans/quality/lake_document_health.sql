-- The documents of each kind by the outcome of their check.
SELECT source, coalesce(reason, 'accepted') AS outcome,
    count(*) AS documents, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT 'ladder_docs' AS source, reason, payload FROM {{checked_ladder_docs}}
    UNION ALL
    SELECT if(lookup_id IS NULL, 'player_blobs', 'summoner_lookups'), reason, payload FROM {{checked_accounts}}
    UNION ALL
    SELECT 'history_blobs', reason, payload FROM {{checked_history_blobs}}
    UNION ALL
    SELECT 'match_blobs', reason, payload FROM {{checked_match_blobs}}
)
GROUP BY ALL
