-- Each lane's champions by the lower Wilson bound of their win rate.
WITH records AS (
    SELECT lane, champion, count(*) AS games, count(*) FILTER (win) AS wins, wins / games AS win_rate,
        games / sum(count(*)) OVER (PARTITION BY lane) AS pick_share,
        sum(kills + assits) / greatest(1, sum(deaths)) AS kda
    FROM {{matches_mart}}
    WHERE champion IS NOT NULL
    GROUP BY lane, champion
), bounded AS (
    SELECT *,
        if(wins = 0, 0, wins + 1.96 ** 2 / 2 - 1.96 * sqrt(wins * (1 - win_rate) + 1.96 ** 2 / 4))
            / (games + 1.96 ** 2) AS win_rate_low
    FROM records
)
SELECT *, row_number() OVER (PARTITION BY lane ORDER BY win_rate_low DESC, games DESC, champion) AS lane_rank
FROM bounded
