SELECT PitchUID, Batter, at_bat_id, ContactPositionZ AS across, ContactPositionX AS depth,
    CASE WHEN ContactPositionX <= 1 THEN '<=1' WHEN ContactPositionX <= 1.5 THEN '(1,1.5]'
         WHEN ContactPositionX <= 2 THEN '(1.5,2]' ELSE '>2' END AS band,
    TaggedPitchType,
    CASE WHEN PitchCall IN ('FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable') THEN 'F' END AS foul_label
FROM roster
WHERE ContactPositionX IS NOT NULL AND ContactPositionZ IS NOT NULL
  AND ContactPositionZ BETWEEN -2 AND 2 AND ContactPositionX BETWEEN -1 AND 3
