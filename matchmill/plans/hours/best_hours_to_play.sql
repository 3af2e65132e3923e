-- The hours ranked by their share of spoilt matches.
SELECT *, rank() OVER (ORDER BY spoilt_share) AS hour_rank
FROM (
    SELECT hour(started) AS game_start_hour, count(*) AS matches,
        count(*) FILTER (given_up) AS surrendered,
        count(*) FILTER (minutes < 5) AS short_matches,
        count(*) FILTER (given_up OR minutes < 5) AS spoilt,
        spoilt / matches AS spoilt_share,
        median(minutes) AS median_length
    FROM {{whole_matches}}
    GROUP BY game_start_hour
)
