, g AS (
    SELECT GROUPING(Batter) AS total, Batter, BatterSide,
        count(*) AS p,
        count(*) FILTER (WHERE PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall')) AS sw3,
        count(*) FILTER (WHERE PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) AS sw5,
        count(*) FILTER (WHERE PitchCall = 'StrikeSwinging') AS whiff,
        count(*) FILTER (WHERE strike_zone = 'Ozone') AS oz,
        count(*) FILTER (WHERE strike_zone = 'Ozone' AND PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable')) AS oz_sw5,
        count(*) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice'))
          + count(*) FILTER (WHERE KorBB IN ('Strikeout', 'Walk')) + count(*) FILTER (WHERE PitchCall = 'HitByPitch') AS pa,
        count(*) FILTER (WHERE KorBB = 'Walk') AS bb,
        count(*) FILTER (WHERE PitchCall = 'HitByPitch') AS hbp,
        count(*) FILTER (WHERE PlayResult = 'Single') AS b1,
        count(*) FILTER (WHERE PlayResult = 'Double') AS b2,
        count(*) FILTER (WHERE PlayResult = 'Triple') AS b3,
        count(*) FILTER (WHERE PlayResult = 'HomeRun') AS hr
    FROM roster
    WHERE PitcherThrows IN ('Right', 'Left') AND Level IN ('TeamExclusive', 'D1', 'LiveHitters')
    GROUP BY GROUPING SETS ((Batter, BatterSide), ())
), r AS (
    SELECT *,
        CASE WHEN total = 1 THEN 100.0 * whiff / nullif(sw3, 0) ELSE 100.0 * whiff / nullif(sw5, 0) END AS whiff_pct,
        100.0 * sw5 / nullif(p, 0) AS swing_pct,
        100.0 * oz_sw5 / nullif(oz, 0) AS chase_pct,
        (0.7::DOUBLE * (bb + hbp) + 0.9::DOUBLE * b1 + 1.25::DOUBLE * b2 + 1.6::DOUBLE * b3 + 2.0::DOUBLE * hr) / nullif(pa, 0) AS woba
    FROM g
)
SELECT CASE WHEN total = 1 THEN 'Overall' ELSE Batter END AS Batter,
    CASE WHEN total = 1 THEN 'N/A' ELSE BatterSide END AS BatterSide,
    total = 1 AS is_total,
    round(whiff_pct, 1) <= 20 AS whiff_good,
    round(swing_pct, 1) <= 40 AS swing_good,
    round(chase_pct, 1) <= 20 AS chase_good,
    round(woba, 3) > 0.365 AS woba_good
FROM r
