-- Each champion's win rate by the phase in which its games ended.
WITH games AS (
    SELECT champion, win, avg(win::INT) OVER (PARTITION BY champion) AS overall,
        CASE WHEN duration_min >= 35 THEN 'late' WHEN duration_min >= 25 THEN 'mid' ELSE 'early' END AS phase
    FROM {{matches_mart}}
    WHERE champion IS NOT NULL AND duration_min >= 5
)
SELECT champion, phase, count(*) AS games, count(*) FILTER (win) AS wins,
    avg(win::INT) AS win_rate, avg(win::INT) - any_value(overall) AS edge
FROM games
GROUP BY champion, phase
