-- Shared stages for the reference SQL of every job (DuckDB dialect):
-- current_pitches (latest export per pitch), dated (Date parses), enriched, roster.
WITH current_pitches AS (
    SELECT * FROM pitch_log
    QUALIFY row_number() OVER (PARTITION BY PitchUID ORDER BY ExportTime DESC) = 1
),
date_parts AS (
    SELECT *,
        regexp_replace(Date, '^\s+|\s+$', '', 'g') AS _t
    FROM current_pitches
),
parsed AS (
    SELECT * EXCLUDE (_t),
        CASE WHEN regexp_matches(_t, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$') THEN
            TRY_CAST(
                (CASE WHEN length(regexp_extract(_t, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$', 3)) = 2
                      THEN '20' || regexp_extract(_t, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$', 3)
                      ELSE regexp_extract(_t, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$', 3) END)
                || '-' || lpad(regexp_extract(_t, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$', 1), 2, '0')
                || '-' || lpad(regexp_extract(_t, '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$', 2), 2, '0')
            AS DATE)
        END AS game_date
    FROM date_parts
),
dated AS (
    SELECT *, CAST(year(game_date) AS INTEGER) AS year FROM parsed WHERE game_date IS NOT NULL
),
clean AS (
    SELECT * REPLACE (
        CASE WHEN isnan(RelSpeed) THEN NULL ELSE RelSpeed END AS RelSpeed,
        CASE WHEN isnan(InducedVertBreak) THEN NULL ELSE InducedVertBreak END AS InducedVertBreak,
        CASE WHEN isnan(HorzBreak) THEN NULL ELSE HorzBreak END AS HorzBreak,
        CASE WHEN isnan(PlateLocHeight) THEN NULL ELSE PlateLocHeight END AS PlateLocHeight,
        CASE WHEN isnan(PlateLocSide) THEN NULL ELSE PlateLocSide END AS PlateLocSide,
        CASE WHEN isnan(ExitSpeed) THEN NULL ELSE ExitSpeed END AS ExitSpeed,
        CASE WHEN isnan(Angle) THEN NULL ELSE Angle END AS Angle,
        CASE WHEN isnan(Direction) THEN NULL ELSE Direction END AS Direction,
        CASE WHEN isnan(Distance) THEN NULL ELSE Distance END AS Distance,
        CASE WHEN isnan(Bearing) THEN NULL ELSE Bearing END AS Bearing,
        CASE WHEN isnan(ContactPositionX) THEN NULL ELSE ContactPositionX END AS ContactPositionX,
        CASE WHEN isnan(ContactPositionZ) THEN NULL ELSE ContactPositionZ END AS ContactPositionZ
    )
    FROM dated
),
scored AS (
    SELECT *,
        CASE WHEN Balls IS NULL OR Strikes IS NULL OR Outs IS NULL OR PlateLocHeight IS NULL OR PlateLocSide IS NULL
             THEN 0.0
             ELSE round(CASE WHEN abs(PlateLocSide) <= 0.833 AND PlateLocHeight BETWEEN 1.5 AND 3.5
                             THEN CAST(-412 - 301 * Strikes + 10 * Outs AS DOUBLE)
                             ELSE CAST(521 + 151 * Balls + 10 * Outs AS DOUBLE) END / 10000, 3)
        END AS take_dv,
        CASE WHEN Balls IS NULL OR Strikes IS NULL OR Outs IS NULL OR PlateLocHeight IS NULL OR PlateLocSide IS NULL
             THEN 0.0
             ELSE round(CASE WHEN abs(PlateLocSide) <= 0.558 AND PlateLocHeight BETWEEN 1.75 AND 3
                             THEN CAST(312 - 100 * Strikes AS DOUBLE)
                             WHEN abs(PlateLocSide) <= 1.1 THEN CAST(-513 - 100 * Strikes AS DOUBLE)
                             ELSE CAST(-832 - 100 * Strikes AS DOUBLE) END / 10000, 3)
        END AS swing_dv
    FROM clean
),
enriched AS (
    SELECT s.*,
        strftime(s.game_date, '%Y-%m-%d') || '_' || coalesce(s.Batter, 'NA') || '_'
            || coalesce(CAST(s.Inning AS VARCHAR), 'NA') || '_' || coalesce(CAST(s.PAofInning AS VARCHAR), 'NA') AS at_bat_id,
        CASE WHEN s.PitchCall IN ('BallCalled', 'StrikeCalled') THEN s.take_dv ELSE s.swing_dv END AS dv,
        CASE WHEN s.PitchCall IN ('BallCalled', 'StrikeCalled') THEN s.swing_dv ELSE s.take_dv END AS other_dv,
        (CASE WHEN s.PitchCall IN ('BallCalled', 'StrikeCalled') THEN s.take_dv ELSE s.swing_dv END)
            > (CASE WHEN s.PitchCall IN ('BallCalled', 'StrikeCalled') THEN s.swing_dv ELSE s.take_dv END) AS good_decision,
        tb.team_name AS team_name,
        coalesce(s.Batter, 'NA') || ' (' || coalesce(tb.team_name, 'NA') || ')' AS batter_full_name,
        coalesce(s.Pitcher, 'NA') || ' (' || coalesce(tp.team_name, 'NA') || ')' AS pitcher_full_name,
        CASE WHEN abs(s.PlateLocSide) <= 0.833 AND s.PlateLocHeight >= 1.5 AND s.PlateLocHeight <= 3.5
             THEN 'Izone' ELSE 'Ozone' END AS strike_zone,
        CASE WHEN abs(s.PlateLocSide) <= 0.558 AND s.PlateLocHeight >= 1.75 AND s.PlateLocHeight <= 3 THEN 'Heart'
             WHEN abs(s.PlateLocSide) <= 1.1 AND s.PlateLocHeight > 3 AND s.PlateLocHeight <= 3.833 THEN 'Top Shadow'
             WHEN abs(s.PlateLocSide) <= 1.1 AND s.PlateLocHeight > 1.16 AND s.PlateLocHeight < 1.75 THEN 'Bottom Shadow'
             WHEN abs(s.PlateLocSide) > 0.558 AND abs(s.PlateLocSide) < 1.1
                  AND s.PlateLocHeight > 1.75 AND s.PlateLocHeight < 3 THEN 'Side Shadow'
             WHEN abs(s.PlateLocSide) < 1.67 AND s.PlateLocHeight > 0.5 AND s.PlateLocHeight < 4.5
                  AND NOT (abs(s.PlateLocSide) <= 1.1 AND s.PlateLocHeight > 1.16 AND s.PlateLocHeight < 3.833) THEN 'Chase'
             ELSE 'Waste' END AS attack_zone
    FROM scored s
    LEFT JOIN team_codes tb ON tb.team_code = s.BatterTeam
    LEFT JOIN team_codes tp ON tp.team_code = s.PitcherTeam
),
roster AS (
    SELECT * FROM enriched
    WHERE BatterTeam = 'ROS_RAM'
      AND NOT coalesce(Batter IN ('Wynner, Saler', 'Dalmann, Zeliah', 'Greham, Haliah',
                                  'Kelsen, Jorie', 'Isholt, Saler', 'Brinton, Dalan'), false)
)
