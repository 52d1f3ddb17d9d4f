SELECT PitchUID, Batter, at_bat_id, -PlateLocSide AS u, PlateLocHeight AS v, TaggedPitchType, PitchCall, PitchofPA, attack_zone
FROM roster
WHERE PlateLocSide IS NOT NULL AND PlateLocHeight IS NOT NULL
  AND -PlateLocSide BETWEEN -2.75 AND 2.75 AND PlateLocHeight BETWEEN 0 AND 5
