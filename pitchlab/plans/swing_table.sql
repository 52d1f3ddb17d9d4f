, g AS (
    SELECT BatterTeam, Batter, TaggedPitchType, GROUPING(TaggedPitchType) AS total,
        count(*) AS pitches,
        count(*) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice'))
          + count(*) FILTER (WHERE KorBB = 'Strikeout') + count(*) FILTER (WHERE KorBB = 'Walk')
          + count(*) FILTER (WHERE PitchCall = 'HitByPitch') AS pa,
        count(*) FILTER (WHERE KorBB = 'Strikeout') AS k,
        count(*) FILTER (WHERE KorBB = 'Walk') AS bb,
        count(*) FILTER (WHERE PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall')) AS sw3,
        count(*) FILTER (WHERE PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) AS sw5,
        count(*) FILTER (WHERE PitchCall = 'StrikeCalled') AS cs,
        count(*) FILTER (WHERE PitchCall = 'StrikeSwinging') AS whiff,
        count(*) FILTER (WHERE strike_zone = 'Ozone') AS oz,
        count(*) FILTER (WHERE strike_zone = 'Ozone' AND PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) AS oz_sw,
        count(*) FILTER (WHERE strike_zone = 'Ozone' AND Strikes = 2) AS oz2,
        count(*) FILTER (WHERE strike_zone = 'Ozone' AND Strikes = 2 AND PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) AS oz2_sw,
        count(*) FILTER (WHERE strike_zone = 'Izone') AS iz,
        count(*) FILTER (WHERE strike_zone = 'Izone' AND PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) AS iz_sw,
        count(*) FILTER (WHERE strike_zone = 'Izone' AND PitchCall = 'StrikeSwinging') AS iz_whiff
    FROM enriched
    GROUP BY GROUPING SETS ((BatterTeam, Batter, TaggedPitchType), (BatterTeam, Batter))
)
SELECT BatterTeam, Batter, CASE WHEN total = 1 THEN 'Overall' ELSE TaggedPitchType END AS pitch_type,
    pitches, pa,
    100.0 * sw3 / nullif(pitches, 0) AS swing_pct,
    100.0 * cs / nullif(pitches, 0) AS called_strike_pct,
    100.0 * oz_sw / nullif(oz, 0) AS chase_pct,
    100.0 * oz2_sw / nullif(oz2, 0) AS chase2k_pct,
    100.0 * whiff / nullif(sw5, 0) AS whiff_pct,
    100.0 * iz / nullif(pitches, 0) AS iz_pct,
    100.0 * iz_sw / nullif(iz, 0) AS iz_swing_pct,
    100.0 * iz_whiff / nullif(iz_sw, 0) AS izw_pct,
    100.0 * k / nullif(pa, 0) AS k_pct,
    100.0 * bb / nullif(pa, 0) AS bb_pct
FROM g
