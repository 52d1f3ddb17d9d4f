, f AS (
    SELECT *,
        CAST((BatterSide = 'Right' AND Direction < 0) OR (BatterSide = 'Left' AND Direction > 0) AS INTEGER) AS is_pulled,
        CAST(PitchCall = 'InPlay' AS INTEGER) AS is_bip,
        PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice') AS bipr
    FROM enriched
), g AS (
    SELECT BatterTeam, Batter,
        count(*) FILTER (WHERE bipr) AS n_bipr,
        count(*) FILTER (WHERE is_pulled = 1 AND is_bip = 1) AS n_pulled,
        avg(Angle) FILTER (WHERE is_pulled = 1 AND bipr AND PlayResult <> 'Sacrifice') AS pull_la,
        avg(Distance) FILTER (WHERE TaggedHitType = 'FlyBall') AS fb_distance,
        count(*) FILTER (WHERE TaggedHitType IN ('LineDrive', 'FlyBall')) AS n_fb_ld
    FROM f GROUP BY BatterTeam, Batter
)
SELECT BatterTeam, Batter,
    coalesce(100.0 * n_pulled / nullif(n_bipr, 0), 0.0) AS pull_pct,
    pull_la, fb_distance,
    100.0 * n_fb_ld / nullif(n_bipr, 0) AS fb_ld_pct
FROM g
