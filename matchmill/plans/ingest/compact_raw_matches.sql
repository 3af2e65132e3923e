-- Each hour of the raw matches. The numbers of files hold while an hour is much smaller than a full file.
SELECT date_trunc('hour', game_start_time) AS hour_start, count(*) AS row_count, count(DISTINCT match_id) AS matches,
    count(DISTINCT retrieve_time::DATE) AS load_dates, sum(gold)::BIGINT AS control_total,
    count(DISTINCT retrieve_time::DATE) AS files_before, 1::BIGINT AS files_after
FROM raw_matches
GROUP BY hour_start
