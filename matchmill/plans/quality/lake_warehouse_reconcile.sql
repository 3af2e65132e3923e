-- Match ids by their state in the histories, the lake and the warehouse.
WITH in_histories AS (
    SELECT DISTINCT match_id, true AS is_listed FROM {{listings}}
), in_lake AS (
    SELECT blob_name[9:-6] AS match_id, if(reason IS NULL, 'sound', 'unsound') AS blob_state
    FROM {{checked_match_blobs}}
    WHERE blob_name LIKE 'matches/_%.json'
), in_warehouse AS (
    SELECT match_id, if(bool_or(lane <> ''), 'usable', 'blank') AS row_state FROM raw_matches GROUP BY match_id
)
SELECT coalesce(is_listed, false) AS listed, coalesce(blob_state, 'absent') AS lake,
    coalesce(row_state, 'absent') AS warehouse, count(*) AS matches, min(match_id) AS first_match_id
FROM in_histories FULL JOIN in_lake USING (match_id) FULL JOIN in_warehouse USING (match_id)
GROUP BY ALL
