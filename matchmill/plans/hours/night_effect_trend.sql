-- The cumulative surrender rates of night and day on every date.
WITH games AS (
    SELECT started::DATE AS played, hour(started) < 8 AS night, given_up::INT AS lost_heart FROM {{whole_matches}}
), dates AS (
    SELECT unnest(generate_series(min(played), max(played), INTERVAL 1 DAY))::DATE AS game_date FROM games
), totals AS (
    SELECT game_date, count(*) FILTER (night) AS night_matches, count(*) FILTER (NOT night) AS day_matches,
        avg(lost_heart) FILTER (night) AS night_rate, avg(lost_heart) FILTER (NOT night) AS day_rate,
        avg(lost_heart) AS pooled
    FROM dates JOIN games ON played <= game_date
    GROUP BY game_date
)
SELECT * EXCLUDE (pooled),
    (night_rate - day_rate) / nullif(
        sqrt(pooled * (1 - pooled) * (1 / nullif(night_matches, 0) + 1 / nullif(day_matches, 0))), 0
    ) AS z_value
FROM totals
