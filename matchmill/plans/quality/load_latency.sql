-- The minutes from each match's end to its first load, by the date of the game.
WITH waits AS (
    SELECT min(game_start_time)::DATE AS game_date,
        date_sub(
            'minute', min(game_start_time + to_seconds(floor(duration_min * 60 + 0.5)::BIGINT)), min(retrieve_time)
        ) AS minutes
    FROM raw_matches
    GROUP BY match_id
)
SELECT game_date, count(*) AS matches, avg((minutes <= 26 * 60)::INT) AS on_target_share,
    max(minutes) AS max_minutes, median(minutes) AS median_minutes
FROM waits
GROUP BY game_date
