-- The groups that chains of close teammates form.
WITH RECURSIVE links AS (
    SELECT unnest([puuid_a, puuid_b]) AS player, unnest([puuid_b, puuid_a]) AS friend
    FROM {{regular_teammates}}
    WHERE games_together * 10 >= greatest(games_a, games_b)
), reached AS (
    SELECT player, friend FROM links
    UNION
    SELECT reached.player, links.friend FROM reached JOIN links ON links.player = reached.friend
), members AS (
    SELECT player AS summoner_puuid, min(friend) AS group_id, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE links.player = reached.player) AS links
    FROM reached
    GROUP BY player
)
SELECT *, (sum(links) OVER (PARTITION BY group_id) // 2)::BIGINT AS group_links FROM members
