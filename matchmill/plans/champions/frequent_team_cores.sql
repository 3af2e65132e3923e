-- The frequent sets of three to five champions, grown one champion at a time.
WITH RECURSIVE picks AS (
    SELECT DISTINCT match_id, win, champion
    FROM {{two_sided_rows}}
    QUALIFY count(*) OVER (PARTITION BY match_id, win) <= 5
), cores AS (
    SELECT match_id, win, [champion] AS champions FROM picks WHERE champion IS NOT NULL
    UNION ALL
    SELECT match_id, win, list_append(champions, champion)
    FROM cores JOIN picks USING (match_id, win)
    WHERE champion > champions[-1]
)
SELECT champions, len(champions) AS size, count(*) AS teams, avg(win::INT) AS win_rate
FROM cores
WHERE len(champions) >= 3
GROUP BY champions
HAVING count(*) >= greatest(2, (SELECT count(DISTINCT (match_id, win)) FROM picks) / 5000)
