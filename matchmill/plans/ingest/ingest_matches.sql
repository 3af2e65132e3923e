-- The raw rows of the matches that the latest ladder's players list in each run's window.
WITH wanted AS (
    SELECT DISTINCT run_id, run_time, match_id
    FROM {{listings}} listings
    JOIN {{run_windows}} runs ON substr(blob_name, length('match-history/' || puuid) + 1) = name_ending
    WHERE puuid IN (SELECT summonerpuuid FROM {{latest_snapshot}})
)
SELECT run_id, participants.* EXCLUDE (retrieve_time), run_time AS retrieve_time
FROM wanted JOIN {{landed_participants}} participants ON participants.match_id = wanted.match_id
