SELECT BatterTeam, Batter, attack_zone, TaggedPitchType,
    count(*) AS pitches,
    count(*) FILTER (WHERE PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) AS swings,
    count(*) FILTER (WHERE PitchCall = 'StrikeSwinging') AS whiffs,
    100.0 * count(*) FILTER (WHERE PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) / count(*) AS swing_pct,
    100.0 * count(*) FILTER (WHERE PitchCall = 'StrikeSwinging')
        / nullif(count(*) FILTER (WHERE PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')), 0) AS whiff_pct
FROM enriched
GROUP BY BatterTeam, Batter, attack_zone, TaggedPitchType
