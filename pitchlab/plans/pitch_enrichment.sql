SELECT PitchUID, game_date, year, at_bat_id, take_dv, swing_dv, dv, other_dv, good_decision, team_name,
       batter_full_name, pitcher_full_name, strike_zone, attack_zone
FROM enriched
