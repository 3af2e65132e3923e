-- The participants whose copies differ, with the columns in which they do.
WITH cells AS (
    UNPIVOT (
        SELECT summoner_puuid, match_id, retrieve_time,
            [COLUMNS(* EXCLUDE (summoner_puuid, match_id, retrieve_time))::VARCHAR]
        FROM raw_matches
    ) ON COLUMNS(* EXCLUDE (summoner_puuid, match_id, retrieve_time)) INTO NAME column_name VALUE cell
), changed AS (
    SELECT summoner_puuid, match_id, column_name, count(DISTINCT retrieve_time) AS copies,
        min(retrieve_time) AS first_retrieved, max(retrieve_time) AS last_retrieved
    FROM cells
    GROUP BY ALL
    HAVING count(DISTINCT cell) > 1
)
SELECT * EXCLUDE (column_name), string_agg(column_name, ',' ORDER BY column_name) AS changed_columns
FROM changed
GROUP BY ALL
