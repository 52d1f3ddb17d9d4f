, versions AS (
    SELECT *, row_number() OVER (PARTITION BY PitchUID ORDER BY ExportTime) AS version
    FROM (SELECT * FROM pitch_log QUALIFY row_number() OVER (PARTITION BY PitchUID, ExportTime) = 1)
), compared AS (
    SELECT n.PitchUID, n.ExportTime, o.ExportTime AS previous_export_time, list_filter([
        CASE WHEN n.GameID IS DISTINCT FROM o.GameID THEN 'GameID' END,
        CASE WHEN n.PitchNo IS DISTINCT FROM o.PitchNo THEN 'PitchNo' END,
        CASE WHEN n.Date IS DISTINCT FROM o.Date THEN 'Date' END,
        CASE WHEN n.Batter IS DISTINCT FROM o.Batter THEN 'Batter' END,
        CASE WHEN n.BatterTeam IS DISTINCT FROM o.BatterTeam THEN 'BatterTeam' END,
        CASE WHEN n.BatterSide IS DISTINCT FROM o.BatterSide THEN 'BatterSide' END,
        CASE WHEN n.Pitcher IS DISTINCT FROM o.Pitcher THEN 'Pitcher' END,
        CASE WHEN n.PitcherTeam IS DISTINCT FROM o.PitcherTeam THEN 'PitcherTeam' END,
        CASE WHEN n.PitcherThrows IS DISTINCT FROM o.PitcherThrows THEN 'PitcherThrows' END,
        CASE WHEN n.Level IS DISTINCT FROM o.Level THEN 'Level' END,
        CASE WHEN n.Inning IS DISTINCT FROM o.Inning THEN 'Inning' END,
        CASE WHEN n.PAofInning IS DISTINCT FROM o.PAofInning THEN 'PAofInning' END,
        CASE WHEN n.PitchofPA IS DISTINCT FROM o.PitchofPA THEN 'PitchofPA' END,
        CASE WHEN n.Balls IS DISTINCT FROM o.Balls THEN 'Balls' END,
        CASE WHEN n.Strikes IS DISTINCT FROM o.Strikes THEN 'Strikes' END,
        CASE WHEN n.Outs IS DISTINCT FROM o.Outs THEN 'Outs' END,
        CASE WHEN n.TaggedPitchType IS DISTINCT FROM o.TaggedPitchType THEN 'TaggedPitchType' END,
        CASE WHEN n.PitchCall IS DISTINCT FROM o.PitchCall THEN 'PitchCall' END,
        CASE WHEN n.KorBB IS DISTINCT FROM o.KorBB THEN 'KorBB' END,
        CASE WHEN n.TaggedHitType IS DISTINCT FROM o.TaggedHitType THEN 'TaggedHitType' END,
        CASE WHEN n.PlayResult IS DISTINCT FROM o.PlayResult THEN 'PlayResult' END,
        CASE WHEN n.RelSpeed IS DISTINCT FROM o.RelSpeed THEN 'RelSpeed' END,
        CASE WHEN n.InducedVertBreak IS DISTINCT FROM o.InducedVertBreak THEN 'InducedVertBreak' END,
        CASE WHEN n.HorzBreak IS DISTINCT FROM o.HorzBreak THEN 'HorzBreak' END,
        CASE WHEN n.PlateLocHeight IS DISTINCT FROM o.PlateLocHeight THEN 'PlateLocHeight' END,
        CASE WHEN n.PlateLocSide IS DISTINCT FROM o.PlateLocSide THEN 'PlateLocSide' END,
        CASE WHEN n.ExitSpeed IS DISTINCT FROM o.ExitSpeed THEN 'ExitSpeed' END,
        CASE WHEN n.Angle IS DISTINCT FROM o.Angle THEN 'Angle' END,
        CASE WHEN n.Direction IS DISTINCT FROM o.Direction THEN 'Direction' END,
        CASE WHEN n.Distance IS DISTINCT FROM o.Distance THEN 'Distance' END,
        CASE WHEN n.Bearing IS DISTINCT FROM o.Bearing THEN 'Bearing' END,
        CASE WHEN n.ContactPositionX IS DISTINCT FROM o.ContactPositionX THEN 'ContactPositionX' END,
        CASE WHEN n.ContactPositionZ IS DISTINCT FROM o.ContactPositionZ THEN 'ContactPositionZ' END,
        CASE WHEN n.Notes IS DISTINCT FROM o.Notes THEN 'Notes' END
    ], lambda x: x IS NOT NULL) AS changed_columns
    FROM versions n JOIN versions o ON n.PitchUID = o.PitchUID AND n.version = o.version + 1
)
SELECT * FROM compared WHERE len(changed_columns) > 0
