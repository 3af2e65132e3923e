-- The blobs that are and are not 100 days old on 1 May 2024, by table and day.
WITH blobs AS (
    SELECT 'player_blobs' AS source, * FROM player_blobs
    UNION ALL SELECT 'history_blobs', * FROM history_blobs
    UNION ALL SELECT 'match_blobs', * FROM match_blobs
), aged AS (
    SELECT *, landed_at + INTERVAL 100 DAY <= TIMESTAMP '2024-05-01' AS expired FROM blobs
)
SELECT source, landed_at::DATE AS landed_date,
    count(*) FILTER (expired) AS blobs_removed,
    count(*) FILTER (NOT expired) AS blobs_kept,
    coalesce(sum(strlen(payload)) FILTER (expired), 0)::BIGINT AS bytes_removed,
    coalesce(sum(strlen(payload)) FILTER (NOT expired), 0)::BIGINT AS bytes_kept
FROM aged
GROUP BY ALL
