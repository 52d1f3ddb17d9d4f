SELECT PitchUID, Date, game_date, CAST(year(game_date) AS INTEGER) AS year FROM parsed
