SELECT BatterTeam, Batter, TaggedPitchType,
    CASE WHEN ContactPositionX <= 1 THEN '<=1' WHEN ContactPositionX <= 1.5 THEN '(1,1.5]'
         WHEN ContactPositionX <= 2 THEN '(1.5,2]' ELSE '>2' END AS band,
    count(*) AS contacts,
    count(*) FILTER (WHERE PitchCall IN ('FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) AS fouls,
    count(*) FILTER (WHERE PitchCall = 'InPlay') AS in_play,
    avg(ExitSpeed) AS avg_ev
FROM enriched
WHERE ContactPositionX IS NOT NULL AND ContactPositionZ IS NOT NULL
  AND ContactPositionZ BETWEEN -2 AND 2 AND ContactPositionX BETWEEN -1 AND 3
GROUP BY ALL
