, g AS (
    SELECT BatterTeam, Batter, TaggedPitchType, GROUPING(TaggedPitchType) AS total,
        count(*) AS pitches,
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
        count(*) FILTER (WHERE PitchCall = 'InPlay') AS bip,
        avg(ExitSpeed) AS avg_ev,
        avg(Angle) AS avg_la,
        count(*) FILTER (WHERE ExitSpeed >= 94) AS hh,
        count(*) FILTER (WHERE ExitSpeed > 94 AND Angle BETWEEN 8 AND 32) AS ss
    FROM enriched
    GROUP BY GROUPING SETS ((BatterTeam, Batter, TaggedPitchType), (BatterTeam, Batter))
), r AS (
    SELECT *, bipr + k + bb + hbp AS pa,
        CASE WHEN total = 1 THEN bipr + k ELSE bipr_nosac + k END AS ab,
        CAST(h + bb + hbp AS DOUBLE) / nullif(bipr + k + bb + hbp, 0) AS obp_,
        CAST(b1 + 2 * b2 + 3 * b3 + 4 * hr AS DOUBLE)
            / nullif(CASE WHEN total = 1 THEN bipr + k ELSE bipr_nosac + k END, 0) AS slg_
    FROM g
)
SELECT BatterTeam, Batter, CASE WHEN total = 1 THEN 'Overall' ELSE TaggedPitchType END AS pitch_type,
    pitches, pa, bip, avg_ev, avg_la,
    CAST(h AS DOUBLE) / nullif(bip, 0) AS babip,
    100.0 * hh / nullif(bip, 0) AS hh_pct,
    100.0 * ss / nullif(bip, 0) AS ss_pct,
    CAST(h AS DOUBLE) / nullif(ab, 0) AS avg,
    obp_ AS obp, slg_ AS slg, obp_ + slg_ AS ops,
    (0.7::DOUBLE * (bb + hbp) + 0.9::DOUBLE * b1 + 1.25::DOUBLE * b2 + 1.6::DOUBLE * b3 + 2.0::DOUBLE * hr) / nullif(pa, 0) AS woba
FROM r
