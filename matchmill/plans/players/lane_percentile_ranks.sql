-- Each row's percentiles in its lane.
SELECT summoner_puuid, match_id, lane,
    percent_rank() OVER (PARTITION BY lane ORDER BY cs / duration_min) AS cs_percentile,
    percent_rank() OVER (PARTITION BY lane ORDER BY gold / duration_min) AS gold_percentile,
    percent_rank() OVER (PARTITION BY lane ORDER BY damage_dealt / duration_min) AS damage_percentile
FROM {{matches_mart}}
WHERE duration_min > 0
