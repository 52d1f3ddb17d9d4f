SELECT PitchUID, attack_zone FROM enriched
