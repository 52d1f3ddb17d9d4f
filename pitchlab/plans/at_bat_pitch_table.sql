SELECT PitchUID, Batter, at_bat_id, PitchofPA AS pitch_no,
    coalesce(CAST(Balls AS VARCHAR), 'NA') || '-' || coalesce(CAST(Strikes AS VARCHAR), 'NA') AS count_label,
    CASE WHEN PitchCall = 'InPlay' AND PlayResult = 'Out' AND TaggedHitType = 'GroundBall' THEN 'Ground Out'
         WHEN PitchCall = 'InPlay' AND PlayResult = 'Out' AND TaggedHitType = 'FlyBall' THEN 'Fly Out'
         WHEN PitchCall = 'InPlay' AND PlayResult = 'Out' AND TaggedHitType = 'LineDrive' THEN 'Line Out'
         WHEN PitchCall = 'InPlay' AND PlayResult = 'Out' AND TaggedHitType = 'Popup' THEN 'Pop Out'
         WHEN PitchCall = 'InPlay' AND PlayResult = 'Out' AND TaggedHitType = 'Bunt' THEN 'Bunt Out'
         WHEN PitchCall = 'InPlay' THEN PlayResult
         WHEN KorBB = 'Strikeout' AND PitchCall = 'StrikeSwinging' THEN 'Strikeout Swinging'
         WHEN KorBB = 'Strikeout' AND PitchCall = 'StrikeCalled' THEN 'Strikeout Looking'
         WHEN KorBB IN ('Strikeout', 'Walk') THEN KorBB
         WHEN PitchCall = 'BallCalled' THEN 'Ball'
         WHEN PitchCall = 'StrikeSwinging' THEN 'Strike Swinging'
         WHEN PitchCall = 'StrikeCalled' THEN 'Strike Called'
         WHEN PitchCall IN ('FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable') THEN 'Foul Ball'
         ELSE PitchCall END AS result,
    TaggedPitchType, RelSpeed, InducedVertBreak, HorzBreak, ExitSpeed, Angle, Distance,
    CASE WHEN dv <> 0 THEN dv END AS dv,
    CASE WHEN good_decision THEN 'Yes' ELSE 'No' END AS good_decision
FROM roster
