-- Each member's rank and changes since the ladder's previous snapshot.
WITH members AS {{numbered_members}}
SELECT m.summonerid, m.retrivetime, m.leauge, m.queue, m.leaguepoints, m.ladder_rank,
    p.ladder_rank - m.ladder_rank AS rank_change,
    m.leaguepoints - p.leaguepoints AS points_change,
    m.totalgames - p.totalgames AS games_change
FROM members m
LEFT JOIN members p
    ON p.leauge = m.leauge AND p.queue = m.queue AND p.summonerid = m.summonerid AND p.number = m.number - 1
