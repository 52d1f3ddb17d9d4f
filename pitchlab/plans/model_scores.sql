SELECT PitchUID, take_dv, swing_dv FROM scored
