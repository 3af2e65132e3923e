-- The number of matches that start in each hour of the day.
SELECT hour(started) AS game_start_hour, count(*) AS games_played FROM {{whole_matches}} GROUP BY ALL
