SELECT PitchUID, Batter FROM dated
WHERE PitcherThrows IN ('Right', 'Left')
  AND Level IN ('TeamExclusive', 'D1', 'LiveHitters')
  AND TaggedPitchType IN ('Fastball', 'Sinker', 'Slider', 'Curveball', 'ChangeUp', 'Splitter', 'Cutter')
  AND PitchCall IN ('BallCalled', 'StrikeCalled', 'StrikeSwinging', 'FoulBall', 'HitByPitch', 'InPlay')
  AND PlayResult IN ('Undefined', 'Out', 'Single', 'Double', 'Triple', 'HomeRun')
  AND TaggedHitType IN ('Undefined', 'GroundBall', 'FlyBall', 'LineDrive', 'Popup')
  AND Balls BETWEEN 0 AND 3 AND Strikes BETWEEN 0 AND 2
  AND game_date BETWEEN (SELECT min(game_date) FROM dated) AND (SELECT max(game_date) FROM dated)
