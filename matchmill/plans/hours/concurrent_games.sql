-- The matches under way in each clock hour. The peak is reached when some match enters the hour.
WITH spans AS (
    SELECT match_id, started, started + to_seconds(floor(minutes * 60 + 0.5)::BIGINT) AS ended FROM {{whole_matches}}
), visits AS (
    SELECT *, greatest(started, hour_start) AS entered
    FROM (
        SELECT *, unnest(range(date_trunc('hour', started), ended, INTERVAL 1 HOUR)) AS hour_start
        FROM spans
        WHERE started < ended
    )
)
SELECT hour_start, count(*) FILTER (started = entered) AS matches_started, count(*) AS matches_running,
    max((
        SELECT count(*) FROM visits other
        WHERE other.hour_start = visits.hour_start AND other.started <= visits.entered AND visits.entered < other.ended
    )) AS peak_matches
FROM visits
GROUP BY hour_start
