-- Welch's test of night against day per lane and metric.
WITH rates AS (
    SELECT lane, hour(game_start_time) < 8 AS night,
        unnest(['kills_min', 'deaths_min', 'cs_min', 'gold_min', 'dmg_min']) AS metric,
        unnest([kills, deaths, cs, gold, damage_dealt]) / duration_min AS rate
    FROM {{matches_mart}}
    WHERE duration_min > 0
), moments AS (
    SELECT lane, metric, count(*) FILTER (night) AS n_night, count(*) FILTER (NOT night) AS n_day,
        avg(rate) FILTER (night) AS mean_night, avg(rate) FILTER (NOT night) AS mean_day,
        var_samp(rate) FILTER (night) / n_night AS a, var_samp(rate) FILTER (NOT night) / n_day AS b,
        least(n_night, n_day) > 1 AND count(DISTINCT (night, rate)) > 2 AS testable
    FROM rates
    GROUP BY lane, metric
)
SELECT * EXCLUDE (a, b, testable),
    CASE WHEN testable THEN (mean_night - mean_day) / sqrt(a + b) END AS t_value,
    CASE WHEN testable THEN (a + b) ** 2 / (a * a / (n_night - 1) + b * b / (n_day - 1)) END AS degrees_of_freedom
FROM moments
