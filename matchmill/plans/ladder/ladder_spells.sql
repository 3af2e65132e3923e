-- Each unbroken stay on a ladder.
WITH members AS (
    SELECT *, number - row_number() OVER (PARTITION BY leauge, queue, summonerid ORDER BY number) AS stay
    FROM {{numbered_members}}
), spells AS (
    SELECT leauge, queue, summonerid, min(retrivetime) AS first_seen, max(retrivetime) AS last_seen,
        count(*) AS snapshots, arg_min(leaguepoints, number) AS entry_points, max(leaguepoints) AS peak_points
    FROM members
    GROUP BY leauge, queue, summonerid, stay
)
SELECT leauge, queue, summonerid, first_seen, last_seen,
    (
        SELECT min(retrivetime) FROM raw_players p
        WHERE p.leauge = s.leauge AND p.queue = s.queue AND retrivetime > last_seen
    ) AS left_at,
    row_number() OVER (PARTITION BY leauge, queue, summonerid ORDER BY first_seen) AS spell_number,
    snapshots, entry_points, peak_points
FROM spells s
