SELECT PitchUID, at_bat_id FROM enriched
