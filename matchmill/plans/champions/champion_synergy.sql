-- Pairs of champions on one team.
WITH picks AS (
    SELECT *, count(*) OVER (PARTITION BY champion) AS picked, avg(win::INT) OVER (PARTITION BY champion) AS rate
    FROM (SELECT DISTINCT match_id, win, champion FROM {{two_sided_rows}})
)
SELECT a.champion AS champion_a, b.champion AS champion_b, count(*) AS teams, count(*) FILTER (a.win) AS wins,
    avg(a.win::INT) AS win_rate, any_value((a.rate + b.rate) / 2) AS expected_win_rate,
    count(*) * (SELECT count(DISTINCT (match_id, win)) FROM picks) / any_value(a.picked * b.picked) AS pick_lift
FROM picks a JOIN picks b ON a.match_id = b.match_id AND a.win = b.win AND a.champion < b.champion
GROUP BY a.champion, b.champion
