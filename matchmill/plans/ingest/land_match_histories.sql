-- Each paged request followed from its first page until a page is short or missing.
WITH RECURSIVE answers AS (
    SELECT * FROM history_pages
    WHERE http_status = 200 AND match_ids IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY puuid, match_type, start_time, end_time, page_start ORDER BY fetched_at DESC, page_id DESC
    ) = 1
), reading AS (
    SELECT DISTINCT puuid, match_type, start_time, end_time,
        0::BIGINT AS pages_read, false AS complete, []::VARCHAR[] AS ids
    FROM history_pages
    UNION ALL
    SELECT puuid, match_type, start_time, end_time, pages_read + 1, len(match_ids) < 100, ids || match_ids
    FROM reading JOIN answers USING (puuid, match_type, start_time, end_time)
    WHERE NOT complete AND page_start = 100 * pages_read
)
SELECT puuid, match_type, start_time, end_time,
    'match-history/' || concat_ws(
        '-', puuid, match_type, strftime(start_time, '%Y%m%d%H%M%S'), strftime(end_time, '%Y%m%d%H%M%S')
    ) || '.json' AS blob_name,
    pages_read, complete, ids AS match_ids
FROM reading
QUALIFY pages_read = max(pages_read) OVER (PARTITION BY puuid, match_type, start_time, end_time)
