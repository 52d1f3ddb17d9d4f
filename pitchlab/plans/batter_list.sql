SELECT DISTINCT Batter, batter_full_name FROM roster ORDER BY Batter NULLS LAST
