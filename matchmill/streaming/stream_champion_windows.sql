-- Timely games per champion in the seven windows that each lies in.
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, champion,
    count(*) AS games, count(*) FILTER (win) AS wins, avg(win::INT) AS win_rate
FROM (
    SELECT champion, win, game_start_time::DATE - to_days(unnest(range(7))::INT) AS window_start
    FROM {{first_usable_copies}}
    WHERE champion IS NOT NULL AND retrieve_time <= game_start_time + INTERVAL 72 HOUR
)
GROUP BY ALL
