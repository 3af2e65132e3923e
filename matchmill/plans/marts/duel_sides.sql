-- Both rows of each match and lane that has exactly one winner and one loser.
SELECT * FROM {{matches_mart}}
WINDOW duel AS (PARTITION BY match_id, lane)
QUALIFY count(*) OVER duel = 2 AND count(DISTINCT win) OVER duel = 2
