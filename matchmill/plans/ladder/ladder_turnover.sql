-- Each snapshot's size, points, arrivals and departures.
WITH members AS (
    SELECT *, lag(number) OVER career AS previous_number, lead(number) OVER career AS next_number,
        count(*) OVER (PARTITION BY leauge, queue, number, summonerpuuid) AS holders
    FROM {{numbered_members}}
    WINDOW career AS (PARTITION BY leauge, queue, summonerid ORDER BY number)
), departures AS (
    SELECT leauge, queue, number + 1 AS number, count(*) AS gone
    FROM members
    WHERE next_number IS DISTINCT FROM members.number + 1
    GROUP BY ALL
)
SELECT leauge, queue, retrivetime, count(*) AS members,
    min(leaguepoints) AS cutoff_points, max(leaguepoints) AS top_points, median(leaguepoints) AS median_points,
    count(*) FILTER (previous_number IS NULL) AS newcomers,
    count(*) FILTER (previous_number < number - 1) AS returners,
    coalesce(any_value(gone), 0) AS leavers,
    count(DISTINCT summonerpuuid) FILTER (holders > 1) AS shared_puuids
FROM members LEFT JOIN departures USING (leauge, queue, number)
GROUP BY leauge, queue, retrivetime
