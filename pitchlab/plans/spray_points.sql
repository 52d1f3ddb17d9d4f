SELECT PitchUID, Batter, at_bat_id,
    Distance * sin(radians(CASE WHEN Bearing < 0 THEN Bearing + 360 ELSE Bearing END)) AS x,
    Distance * cos(radians(CASE WHEN Bearing < 0 THEN Bearing + 360 ELSE Bearing END)) AS z,
    PlayResult,
    coalesce(PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice'), false) AS in_play
FROM roster
WHERE Distance IS NOT NULL AND Bearing IS NOT NULL
