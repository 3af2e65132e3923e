-- Each run with its window and the ending of the names of its histories.
SELECT *,
    coalesce(start_time, run_time - INTERVAL 24 HOUR) AS window_start,
    coalesce(end_time, run_time) AS window_end,
    '-ranked-' || strftime(window_start, '%Y%m%d%H%M%S') || '-' || strftime(window_end, '%Y%m%d%H%M%S') || '.json'
        AS name_ending
FROM ingest_runs
