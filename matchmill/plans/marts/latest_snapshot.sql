-- The raw players rows of the newest load.
SELECT * FROM raw_players QUALIFY rank() OVER (ORDER BY retrivetime DESC) = 1
