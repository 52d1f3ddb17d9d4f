, g AS (
    SELECT Batter, BatterSide, GROUPING(Batter) AS total,
        count(*) AS p,
        count(*) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun')) AS h,
        count(*) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice')) AS bipr,
        count(*) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Error', 'FieldersChoice')) AS bipr_nosac,
        count(*) FILTER (WHERE PlayResult = 'Single') AS b1,
        count(*) FILTER (WHERE PlayResult = 'Double') AS b2,
        count(*) FILTER (WHERE PlayResult = 'Triple') AS b3,
        count(*) FILTER (WHERE PlayResult = 'HomeRun') AS hr,
        count(*) FILTER (WHERE KorBB = 'Strikeout') AS k,
        count(*) FILTER (WHERE KorBB = 'Walk') AS bb,
        count(*) FILTER (WHERE PitchCall = 'HitByPitch') AS hbp,
        avg(Angle) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice')) AS avg_la,
        avg(ExitSpeed) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice')) AS avg_ev,
        max(ExitSpeed) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice')) AS max_ev,
        count(*) FILTER (WHERE ExitSpeed >= 94 AND PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice')) AS hh,
        count(*) FILTER (WHERE ExitSpeed >= 95 AND Angle BETWEEN 10 AND 30 AND PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice')) AS barrel,
        count(*) FILTER (WHERE PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall')) AS sw3,
        count(*) FILTER (WHERE PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) AS sw5,
        count(*) FILTER (WHERE PitchCall = 'StrikeSwinging') AS whiff,
        count(*) FILTER (WHERE strike_zone = 'Ozone') AS oz,
        count(*) FILTER (WHERE strike_zone = 'Ozone' AND PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) AS oz_sw5,
        count(*) FILTER (WHERE strike_zone = 'Izone') AS iz,
        count(*) FILTER (WHERE strike_zone = 'Izone' AND PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) AS iz_sw5,
        count(*) FILTER (WHERE strike_zone = 'Izone' AND PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall')) AS iz_sw3,
        count(*) FILTER (WHERE strike_zone = 'Izone' AND PitchCall = 'StrikeSwinging') AS iz_whiff,
        avg(dv) AS mean_dv
    FROM roster
    WHERE PitcherThrows IN ('Right', 'Left') AND Level IN ('TeamExclusive', 'D1', 'LiveHitters')
    GROUP BY GROUPING SETS ((Batter, BatterSide), ())
), r AS (
    SELECT *, bipr + k + bb + hbp AS pa FROM g
)
SELECT CASE WHEN total = 1 THEN 'Overall' ELSE Batter END AS Batter,
    CASE WHEN total = 1 THEN 'N/A' ELSE BatterSide END AS BatterSide,
    total = 1 AS is_total,
    p, pa, bipr_nosac + k AS ab, bipr AS bip, avg_la, avg_ev, max_ev, hh,
    100.0 * hh / nullif(bipr, 0) AS hh_pct,
    100.0 * barrel / nullif(bipr, 0) AS barrel_pct,
    100.0 * sw5 / nullif(p, 0) AS swing_pct,
    CASE WHEN total = 1 THEN 100.0 * whiff / nullif(sw3, 0) ELSE 100.0 * whiff / nullif(sw5, 0) END AS whiff_pct,
    100.0 * oz_sw5 / nullif(oz, 0) AS chase_pct,
    100.0 * iz / nullif(p, 0) AS iz_pct,
    CASE WHEN total = 1 THEN 100.0 * iz_sw5 / nullif(iz, 0) ELSE 100.0 * iz_sw3 / nullif(iz, 0) END AS iz_swing_pct,
    100.0 * iz_whiff / nullif(iz_sw5, 0) AS izw_pct,
    100.0 * k / nullif(pa, 0) AS k_pct,
    100.0 * bb / nullif(pa, 0) AS bb_pct,
    CAST(h AS DOUBLE) / nullif(bipr + k, 0) AS avg,
    CAST(h + bb + hbp AS DOUBLE) / nullif(pa, 0) AS obp,
    CAST(b1 + 2 * b2 + 3 * b3 + 4 * hr AS DOUBLE) / nullif(bipr + k, 0) AS slg,
    (0.7::DOUBLE * (bb + hbp) + 0.9::DOUBLE * b1 + 1.25::DOUBLE * b2 + 1.6::DOUBLE * b3 + 2.0::DOUBLE * hr) / nullif(pa, 0) AS woba,
    100.0 * (100.0 * mean_dv) / 1.1652625500270837 AS dv_plus
FROM r
