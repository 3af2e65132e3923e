-- Each member's latest standing and peak.
SELECT leauge, queue, summonerid, summonerpuuid AS puuid, summonername, leaguepoints AS lp, wins, losses,
    min(retrivetime) OVER career AS first_seen, retrivetime AS last_seen,
    count(DISTINCT retrivetime) OVER career AS snapshots, max(leaguepoints) OVER career AS peak_lp,
    first_value(retrivetime) OVER (career ORDER BY leaguepoints DESC, retrivetime) AS peak_at
FROM raw_players
WINDOW career AS (PARTITION BY leauge, queue, summonerid)
QUALIFY row_number() OVER (career ORDER BY retrivetime DESC) = 1
