-- What each run loaded.
WITH copies AS (
    SELECT match_id, retrieve_time,
        min(retrieve_time) OVER (PARTITION BY match_id) AS first_loaded,
        min(game_start_time) OVER (PARTITION BY match_id) AS started
    FROM raw_matches
), owned AS (
    SELECT copies.*, run_id
    FROM copies
    ASOF JOIN (SELECT run_time, max(run_id) AS run_id FROM ingest_runs GROUP BY run_time) owners
        ON retrieve_time >= run_time
)
SELECT r.run_id, r.run_time,
    (SELECT count(*) FROM raw_players p WHERE p.leauge = r.leauge AND p.queue = r.queue AND retrivetime = r.run_time)
        AS player_rows,
    count(match_id) AS match_rows,
    count(DISTINCT match_id) AS matches,
    count(DISTINCT match_id) FILTER (retrieve_time = first_loaded) AS new_matches,
    count(DISTINCT match_id) FILTER (retrieve_time = first_loaded AND first_loaded > started + INTERVAL 48 HOUR)
        AS late_matches
FROM ingest_runs r LEFT JOIN owned ON owned.run_id = r.run_id
GROUP BY r.run_id, r.run_time, r.leauge, r.queue
