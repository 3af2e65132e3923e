-- Each member of each snapshot once, with the snapshot's number on its ladder and the member's rank in it.
SELECT *, dense_rank() OVER (PARTITION BY leauge, queue ORDER BY retrivetime) AS number,
    rank() OVER (PARTITION BY leauge, queue, retrivetime ORDER BY leaguepoints DESC) AS ladder_rank
FROM (SELECT DISTINCT * FROM raw_players)
