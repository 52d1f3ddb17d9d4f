SELECT PitchUID, strike_zone FROM enriched
