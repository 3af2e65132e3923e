-- Every champion in every week with games.
WITH picks AS (
    SELECT date_trunc('week', game_start_time)::DATE AS week_start, champion, win
    FROM {{matches_mart}}
    WHERE champion IS NOT NULL
), grid AS (
    FROM (SELECT DISTINCT week_start FROM picks), (SELECT DISTINCT champion FROM picks)
), weekly AS (
    SELECT week_start, champion, count(win) AS games,
        games / sum(count(win)) OVER (PARTITION BY week_start) AS pick_share, avg(win::INT) AS win_rate
    FROM grid LEFT JOIN picks USING (week_start, champion)
    GROUP BY week_start, champion
)
SELECT weekly.*, earlier.pick_share AS previous_share,
    rank() OVER (PARTITION BY weekly.week_start ORDER BY weekly.games DESC) AS pick_rank
FROM weekly
LEFT JOIN weekly earlier ON earlier.champion = weekly.champion AND earlier.week_start = weekly.week_start - 7
