-- The mart's middle and bottom lane rows of the nights of March 2024.
SELECT * FROM {{matches_mart}}
WHERE strftime(game_start_time, '%Y-%m') = '2024-03' AND hour(game_start_time) < 8 AND lane IN ('MIDDLE', 'BOTTOM')
