, g AS (
    SELECT BatterTeam, Batter, attack_zone,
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
        count(*) FILTER (WHERE PitchCall = 'StrikeCalled') AS cs,
        avg(dv) AS mean_dv
    FROM enriched
    GROUP BY BatterTeam, Batter, attack_zone
), b AS (
    SELECT * FROM (VALUES ('Heart', -4.193360), ('Top Shadow', -0.800930), ('Bottom Shadow', -0.145014),
                          ('Side Shadow', -3.956908), ('Chase', 6.434582), ('Waste', 9.263188)) AS t(zone, base)
), r AS (
    SELECT g.*, CAST(b.base AS DOUBLE) AS base, bipr + k + bb + hbp AS pa,
        CAST(h + bb + hbp AS DOUBLE) / nullif(bipr + k + bb + hbp, 0) AS obp_,
        CAST(b1 + 2 * b2 + 3 * b3 + 4 * hr AS DOUBLE) / nullif(bipr + k, 0) AS slg_
    FROM g LEFT JOIN b ON b.zone = g.attack_zone
)
SELECT BatterTeam, Batter, attack_zone, pitches, pa,
    100.0 * sw5 / nullif(pitches, 0) AS swing_pct,
    100.0 * whiff / nullif(sw5, 0) AS whiff_pct,
    100.0 * cs / nullif(pitches, 0) AS called_strike_pct,
    CAST(h AS DOUBLE) / nullif(bipr + k, 0) AS avg,
    obp_ AS obp, slg_ AS slg, obp_ + slg_ AS ops,
    (0.7::DOUBLE * (bb + hbp) + 0.9::DOUBLE * b1 + 1.25::DOUBLE * b2 + 1.6::DOUBLE * b3 + 2.0::DOUBLE * hr) / nullif(pa, 0) AS woba,
    CASE WHEN attack_zone IN ('Chase', 'Waste') THEN 100.0 * (100.0 * mean_dv) / base
         ELSE 100.0 * (2.0 * base - 100.0 * mean_dv) / base END AS dv_plus
FROM r
