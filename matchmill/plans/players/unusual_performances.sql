-- The rows whose deaths per minute lie far above the median of their lane and champion.
WITH centred AS (
    SELECT summoner_puuid, match_id, lane, champion, deaths / duration_min AS deaths_min,
        median(deaths / duration_min) OVER (PARTITION BY lane, champion) AS group_median
    FROM {{matches_mart}}
    WHERE champion IS NOT NULL AND duration_min >= 10
    QUALIFY count(*) OVER (PARTITION BY lane, champion) >= 10
), spread AS (
    SELECT *, median(abs(deaths_min - group_median)) OVER (PARTITION BY lane, champion) AS group_mad FROM centred
)
SELECT *, 0.6745 * (deaths_min - group_median) / group_mad AS score FROM spread WHERE group_mad > 0 AND score > 3.5
