-- The raw table once all match documents have streamed in.
SELECT * FROM {{landed_participants}}
