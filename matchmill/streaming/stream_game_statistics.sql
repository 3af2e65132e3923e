-- The live statistics once all raw rows have streamed in.
SELECT * FROM {{game_statistics_mart}}
