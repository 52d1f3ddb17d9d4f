SELECT PitchUID, GameID, Date FROM parsed WHERE game_date IS NULL
