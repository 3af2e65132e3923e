-- The mart's rows of the matches that have both winners and losers.
SELECT * FROM {{matches_mart}} QUALIFY count(DISTINCT win) OVER (PARTITION BY match_id) = 2
