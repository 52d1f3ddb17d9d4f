SELECT BatterTeam, Batter, min(game_date) AS first_date, max(game_date) AS last_date,
       strftime(min(game_date), '%m/%d/%y') || ' - ' || strftime(max(game_date), '%m/%d/%y') AS label
FROM dated
GROUP BY BatterTeam, Batter
