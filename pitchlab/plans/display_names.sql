SELECT PitchUID, team_name, batter_full_name, pitcher_full_name FROM enriched
