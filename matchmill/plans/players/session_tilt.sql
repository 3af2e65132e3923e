-- Results by place in the sitting and by the result before.
WITH timed AS (
    SELECT *, game_start_time + to_seconds(floor(duration_min * 60 + 0.5)::BIGINT) AS ended FROM {{matches_mart}}
), flagged AS (
    SELECT *, coalesce(game_start_time - INTERVAL 30 MINUTE > max(ended) OVER earlier, true) AS opens
    FROM timed
    WINDOW earlier AS (
        PARTITION BY summoner_puuid ORDER BY game_start_time, match_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY summoner_puuid ORDER BY game_start_time, match_id) AS sitting
    FROM flagged
), placed AS (
    SELECT summoner_puuid, win, deaths, least(row_number() OVER games, 6) AS game_in_session,
        CASE lag(win) OVER games WHEN true THEN 'win' WHEN false THEN 'loss' ELSE 'none' END AS previous_result,
        lead(win) OVER games IS NULL AS stops
    FROM numbered
    WINDOW games AS (PARTITION BY summoner_puuid, sitting ORDER BY game_start_time, match_id)
)
SELECT game_in_session, previous_result, count(*) AS games, count(DISTINCT summoner_puuid) AS players,
    avg(win::INT) AS win_rate, avg(deaths) AS avg_deaths, avg(stops::INT) AS stop_rate
FROM placed
GROUP BY ALL
