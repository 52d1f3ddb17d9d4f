, labelled AS (
    SELECT *,
        coalesce(CAST(Balls AS VARCHAR), 'NA') || '-' || coalesce(CAST(Strikes AS VARCHAR), 'NA') AS cl,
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
             ELSE PitchCall END AS oc
    FROM enriched
), pa AS (
    SELECT GameID, Inning, PAofInning, Batter, count(*) AS pitches, max(PitchofPA) AS last_pitch, max(at_bat_id) AS at_bat_id
    FROM labelled GROUP BY GameID, Inning, PAofInning, Batter
), finals AS (
    SELECT l.GameID, l.Inning, l.PAofInning, l.Batter, count(*) AS n, min(cl) AS cl, min(oc) AS oc, min(Pitcher) AS pitcher
    FROM labelled l JOIN pa ON l.GameID = pa.GameID AND l.Inning IS NOT DISTINCT FROM pa.Inning
        AND l.PAofInning IS NOT DISTINCT FROM pa.PAofInning AND l.Batter IS NOT DISTINCT FROM pa.Batter
        AND l.PitchofPA = pa.last_pitch
    GROUP BY l.GameID, l.Inning, l.PAofInning, l.Batter
)
SELECT pa.GameID, pa.Inning, pa.PAofInning, pa.Batter, pa.at_bat_id,
    CASE WHEN f.n = 1 THEN f.pitcher END AS pitcher,
    pa.pitches, pa.last_pitch,
    CASE WHEN f.n = 1 THEN f.cl END AS final_count,
    CASE WHEN f.n = 1 THEN f.oc END AS outcome
FROM pa LEFT JOIN finals f ON f.GameID = pa.GameID AND f.Inning IS NOT DISTINCT FROM pa.Inning
    AND f.PAofInning IS NOT DISTINCT FROM pa.PAofInning AND f.Batter IS NOT DISTINCT FROM pa.Batter
