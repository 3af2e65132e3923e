-- The matches mart.
SELECT * EXCLUDE (retrieve_time) FROM {{latest_usable_copies}}
