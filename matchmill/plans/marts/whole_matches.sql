-- Each match with its start, length and outcome.
SELECT match_id, max(game_start_time) AS started, max(duration_min) AS minutes, bool_or(surrender) AS given_up
FROM {{matches_mart}}
GROUP BY match_id
