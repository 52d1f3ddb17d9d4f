, g AS (
    SELECT BatterTeam, Batter, count_label,
        count(*) AS pitches,
        count(*) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun')) AS h,
        count(*) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice')) AS bipr,
        count(*) FILTER (WHERE PlayResult = 'Single') AS b1,
        count(*) FILTER (WHERE PlayResult = 'Double') AS b2,
        count(*) FILTER (WHERE PlayResult = 'Triple') AS b3,
        count(*) FILTER (WHERE PlayResult = 'HomeRun') AS hr,
        count(*) FILTER (WHERE KorBB = 'Strikeout') AS k,
        count(*) FILTER (WHERE KorBB = 'Walk') AS bb,
        count(*) FILTER (WHERE PitchCall = 'HitByPitch') AS hbp,
        count(*) FILTER (WHERE PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) AS sw5,
        count(*) FILTER (WHERE PitchCall = 'StrikeSwinging') AS whiff,
        count(*) FILTER (WHERE strike_zone = 'Ozone') AS oz,
        count(*) FILTER (WHERE strike_zone = 'Ozone' AND PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) AS oz_sw5
    FROM (SELECT *, coalesce(CAST(Balls AS VARCHAR), 'NA') || '-' || coalesce(CAST(Strikes AS VARCHAR), 'NA') AS count_label FROM enriched)
    GROUP BY BatterTeam, Batter, count_label
), r AS (
    SELECT *, bipr + k + bb + hbp AS pa FROM g
)
SELECT BatterTeam, Batter, count_label, pitches, pa,
    CAST(h AS DOUBLE) / nullif(bipr + k, 0) AS avg,
    CAST(h + bb + hbp AS DOUBLE) / nullif(pa, 0) AS obp,
    CAST(b1 + 2 * b2 + 3 * b3 + 4 * hr AS DOUBLE) / nullif(bipr + k, 0) AS slg,
    (0.7::DOUBLE * (bb + hbp) + 0.9::DOUBLE * b1 + 1.25::DOUBLE * b2 + 1.6::DOUBLE * b3 + 2.0::DOUBLE * hr) / nullif(pa, 0) AS woba,
    100.0 * sw5 / nullif(pitches, 0) AS swing_pct,
    100.0 * whiff / nullif(sw5, 0) AS whiff_pct,
    100.0 * oz_sw5 / nullif(oz, 0) AS chase_pct,
    100.0 * k / nullif(pa, 0) AS k_pct,
    100.0 * bb / nullif(pa, 0) AS bb_pct
FROM r
