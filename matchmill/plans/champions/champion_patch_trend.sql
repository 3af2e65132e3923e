-- Every champion in every patch with games, beside the patch before.
WITH picks AS (
    SELECT TRY_CAST(parts[1] AS INT) AS major, TRY_CAST(parts[2] AS INT) AS minor, champion, win
    FROM {{matches_mart}} mart
    JOIN (SELECT match_id, string_split(game_version, '.') AS parts FROM match_versions) USING (match_id)
    WHERE champion IS NOT NULL AND parts[1] SIMILAR TO '[0-9]{1,9}' AND parts[2] SIMILAR TO '[0-9]{1,9}'
), grid AS (
    FROM (SELECT DISTINCT major, minor FROM picks), (SELECT DISTINCT champion FROM picks)
), rates AS (
    SELECT major, minor, major || '.' || minor AS patch, champion, count(win) AS games, count(*) FILTER (win) AS wins,
        games / sum(count(win)) OVER (PARTITION BY major, minor) AS pick_share, avg(win::INT) AS win_rate
    FROM grid LEFT JOIN picks USING (major, minor, champion)
    GROUP BY major, minor, champion
)
SELECT * EXCLUDE (major, minor), lag(patch) OVER in_order AS previous_patch,
    pick_share - lag(pick_share) OVER in_order AS pick_share_change,
    win_rate - lag(win_rate) OVER in_order AS win_rate_change
FROM rates
WINDOW in_order AS (PARTITION BY champion ORDER BY major, minor)
