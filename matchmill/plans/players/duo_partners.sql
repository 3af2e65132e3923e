-- Regular teammates together and apart.
SELECT * EXCLUDE (games_a, wins_a, games_b, wins_b),
    (wins_a - wins_together) / nullif(games_a - games_together, 0) AS win_rate_a_apart,
    (wins_b - wins_together) / nullif(games_b - games_together, 0) AS win_rate_b_apart
FROM {{regular_teammates}}
