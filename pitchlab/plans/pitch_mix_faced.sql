, g AS (
    SELECT BatterTeam, Batter, PitcherThrows, TaggedPitchType, count(*) AS pitches, avg(RelSpeed) AS avg_speed
    FROM enriched GROUP BY BatterTeam, Batter, PitcherThrows, TaggedPitchType
)
SELECT BatterTeam, Batter, PitcherThrows, TaggedPitchType, pitches,
    100.0 * pitches / sum(pitches) OVER (PARTITION BY BatterTeam, Batter, PitcherThrows) AS share_pct,
    avg_speed
FROM g
