-- Matches by weekday and hour. European summer time runs between 01:00 UTC on the last Sundays of March and October.
WITH zones(time_zone, winter_offset, summer_offset) AS (
    VALUES ('UTC', 0, 0), ('Europe/London', 0, 1), ('Europe/Berlin', 1, 2)
), seasons AS (
    SELECT *, make_timestamp(year(started), 3, 31, 1, 0, 0) AS march,
        make_timestamp(year(started), 10, 31, 1, 0, 0) AS october,
        started >= march - to_days(dayofweek(march)) AND started < october - to_days(dayofweek(october)) AS summer
    FROM {{whole_matches}}
), placed AS (
    SELECT time_zone, minutes, given_up, started + to_hours(if(summer, summer_offset, winter_offset)) AS local_start,
        isodow(local_start) AS weekday, hour(local_start) AS local_hour
    FROM seasons, zones
), cells AS (
    SELECT time_zone, weekday, local_hour FROM zones, range(1, 8) days(weekday), range(24) hours(local_hour)
)
SELECT time_zone, weekday, local_hour, count(minutes) AS matches,
    avg(minutes) AS avg_game_length, avg(given_up::INT) AS surrender_rate
FROM cells LEFT JOIN placed USING (time_zone, weekday, local_hour)
GROUP BY ALL
