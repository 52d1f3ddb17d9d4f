SELECT PitchUID, dv, other_dv, good_decision FROM enriched
