-- Each mart's row count and control total.
SELECT 'matches' AS mart, count(*) AS row_count, coalesce(sum(kills), 0)::BIGINT AS control_total FROM {{matches_mart}}
UNION ALL
SELECT 'players', count(*), coalesce(sum(lp), 0)::BIGINT FROM {{players_mart}}
UNION ALL
SELECT 'game_statistics', count(*), coalesce(sum(games_played), 0)::BIGINT FROM {{game_statistics_mart}}
