-- The live matches mart once all raw rows have streamed in.
SELECT * FROM {{latest_usable_copies}}
