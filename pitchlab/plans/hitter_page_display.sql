, slice AS (
    SELECT *, PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall') AS sw3,
        PitchCall IN ('StrikeSwinging', 'InPlay', 'FoulBall', 'FoulBallFieldable', 'FoulBallNotFieldable') AS sw5,
        PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun') AS hit,
        PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice') AS bipr
    FROM roster
    WHERE PitcherThrows IN ('Right', 'Left') AND Level IN ('TeamExclusive', 'D1', 'LiveHitters')
      AND TaggedPitchType IN ('Fastball', 'Sinker', 'Slider', 'Curveball', 'ChangeUp', 'Splitter', 'Cutter')
      AND PitchCall IN ('BallCalled', 'StrikeCalled', 'StrikeSwinging', 'FoulBall', 'HitByPitch', 'InPlay')
      AND PlayResult IN ('Undefined', 'Out', 'Single', 'Double', 'Triple', 'HomeRun')
      AND TaggedHitType IN ('Undefined', 'GroundBall', 'FlyBall', 'LineDrive', 'Popup')
      AND Balls IN (0, 1, 2, 3) AND Strikes IN (0, 1, 2)
), grouped AS (
    -- One row per hitter and pitch type, per hitter overall, and per hitter and zone.
    SELECT Batter, TaggedPitchType, attack_zone, GROUPING(TaggedPitchType) AS no_type, GROUPING(attack_zone) AS no_zone,
        count(*)::DOUBLE AS n, count(*) FILTER (WHERE hit) AS h,
        count(*) FILTER (WHERE bipr) AS put, count(*) FILTER (WHERE bipr AND PlayResult <> 'Sacrifice') AS put_nosac,
        count(*) FILTER (WHERE PlayResult = 'Single') AS b1, count(*) FILTER (WHERE PlayResult = 'Double') AS b2,
        count(*) FILTER (WHERE PlayResult = 'Triple') AS b3, count(*) FILTER (WHERE PlayResult = 'HomeRun') AS hr,
        count(*) FILTER (WHERE KorBB = 'Strikeout') AS k, count(*) FILTER (WHERE KorBB = 'Walk') AS bb,
        count(*) FILTER (WHERE PitchCall = 'HitByPitch') AS hbp, count(*) FILTER (WHERE PitchCall = 'InPlay') AS bip,
        avg(ExitSpeed) AS avg_ev, avg(Angle) AS avg_la,
        count(*) FILTER (WHERE ExitSpeed >= 94)::DOUBLE AS hh,
        count(*) FILTER (WHERE ExitSpeed > 94 AND Angle BETWEEN 8 AND 32)::DOUBLE AS ss,
        count(*) FILTER (WHERE sw3)::DOUBLE AS sw3, count(*) FILTER (WHERE sw5)::DOUBLE AS sw5,
        count(*) FILTER (WHERE PitchCall = 'StrikeCalled')::DOUBLE AS called,
        count(*) FILTER (WHERE PitchCall = 'StrikeSwinging')::DOUBLE AS whiff,
        count(*) FILTER (WHERE strike_zone = 'Ozone') AS oz, count(*) FILTER (WHERE strike_zone = 'Ozone' AND sw5)::DOUBLE AS oz_sw,
        count(*) FILTER (WHERE strike_zone = 'Ozone' AND Strikes = 2) AS oz2,
        count(*) FILTER (WHERE strike_zone = 'Ozone' AND Strikes = 2 AND sw5)::DOUBLE AS oz2_sw,
        count(*) FILTER (WHERE strike_zone = 'Izone')::DOUBLE AS iz, count(*) FILTER (WHERE strike_zone = 'Izone' AND sw5)::DOUBLE AS iz_sw,
        count(*) FILTER (WHERE strike_zone = 'Izone' AND PitchCall = 'StrikeSwinging')::DOUBLE AS iz_whiff,
        100 * (sum(CAST(round(dv * 1000) AS BIGINT)) / 1000.0::DOUBLE / count(*)) AS m,
        CASE attack_zone WHEN 'Heart' THEN -4.193360 WHEN 'Top Shadow' THEN -0.800930 WHEN 'Bottom Shadow' THEN -0.145014
             WHEN 'Side Shadow' THEN -3.956908 WHEN 'Chase' THEN 6.434582 WHEN 'Waste' THEN 9.263188 END::DOUBLE AS base
    FROM slice
    GROUP BY GROUPING SETS ((Batter, TaggedPitchType), (Batter), (Batter, attack_zone))
), rates AS (
    SELECT *, coalesce(CASE WHEN no_type = 0 THEN TaggedPitchType WHEN no_zone = 0 THEN attack_zone END, 'Overall') AS row_label,
        put + k + bb + hbp AS pa, CASE WHEN no_type = 0 THEN put_nosac + k ELSE put + k END AS ab
    FROM grouped
), plain AS (
    SELECT *, h::DOUBLE / nullif(ab, 0) AS avg_, (h + bb + hbp)::DOUBLE / nullif(pa, 0) AS obp_,
        (b1 + 2 * b2 + 3 * b3 + 4 * hr)::DOUBLE / nullif(ab, 0) AS slg_,
        (0.7::DOUBLE * (bb + hbp) + 0.9::DOUBLE * b1 + 1.25::DOUBLE * b2 + 1.6::DOUBLE * b3 + 2.0::DOUBLE * hr) / nullif(pa, 0) AS woba_
    FROM rates
), cells AS (
    SELECT 'batted_ball_table' AS report, Batter, row_label, unnest([
        {'metric': 'avg_ev', 'value': avg_ev}, {'metric': 'avg_la', 'value': avg_la}, {'metric': 'babip', 'value': h::DOUBLE / nullif(bip, 0)},
        {'metric': 'hh_pct', 'value': hh / nullif(bip, 0) * 100}, {'metric': 'ss_pct', 'value': ss / nullif(bip, 0) * 100},
        {'metric': 'avg', 'value': avg_}, {'metric': 'obp', 'value': obp_}, {'metric': 'slg', 'value': slg_},
        {'metric': 'ops', 'value': printf('%.3f', obp_)::DOUBLE + printf('%.3f', slg_)::DOUBLE}, {'metric': 'woba', 'value': woba_}]) AS c
    FROM plain WHERE no_zone = 1
    UNION ALL
    SELECT 'swing_table', Batter, row_label, unnest([
        {'metric': 'swing_pct', 'value': sw3 / n * 100}, {'metric': 'called_strike_pct', 'value': called / n * 100},
        {'metric': 'chase_pct', 'value': oz_sw / nullif(oz, 0) * 100}, {'metric': 'chase2k_pct', 'value': oz2_sw / nullif(oz2, 0) * 100},
        {'metric': 'whiff_pct', 'value': whiff / nullif(sw5, 0) * 100}, {'metric': 'iz_pct', 'value': iz / n * 100},
        {'metric': 'iz_swing_pct', 'value': iz_sw / nullif(iz, 0) * 100}, {'metric': 'izw_pct', 'value': iz_whiff / nullif(iz_sw, 0) * 100},
        {'metric': 'k_pct', 'value': k::DOUBLE / nullif(pa, 0) * 100}, {'metric': 'bb_pct', 'value': bb::DOUBLE / nullif(pa, 0) * 100}])
    FROM plain WHERE no_zone = 1
    UNION ALL
    SELECT 'location_table', Batter, row_label, unnest([
        {'metric': 'swing_pct', 'value': sw5 / n * 100}, {'metric': 'whiff_pct', 'value': whiff / nullif(sw5, 0) * 100},
        {'metric': 'called_strike_pct', 'value': called / n * 100}, {'metric': 'avg', 'value': avg_}, {'metric': 'obp', 'value': obp_},
        {'metric': 'slg', 'value': slg_}, {'metric': 'ops', 'value': printf('%.3f', obp_)::DOUBLE + printf('%.3f', slg_)::DOUBLE},
        {'metric': 'woba', 'value': woba_},
        {'metric': 'dv_plus', 'value': CASE WHEN row_label IN ('Chase', 'Waste') THEN m / base * 100 ELSE (2 * base - m) / base * 100 END}])
    FROM plain WHERE no_zone = 0
)
-- printf rounds the exact binary value, ties to the even digit; adding 0 clears a negative zero.
SELECT report, Batter, row_label, c.metric AS metric,
    CASE WHEN c.metric IN ('babip', 'avg', 'obp', 'slg', 'ops', 'woba') THEN printf('%.3f', c.value)
         WHEN c.metric = 'dv_plus' THEN printf('%.0f', c.value) ELSE printf('%.1f', c.value) END::DOUBLE + 0 AS shown
FROM cells
