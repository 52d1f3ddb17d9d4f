, pas AS (SELECT DISTINCT Batter, game_date, Inning, PAofInning FROM roster)
SELECT Batter, game_date,
    CAST(row_number() OVER (PARTITION BY Batter, game_date ORDER BY Inning NULLS LAST, PAofInning NULLS LAST) AS INTEGER) AS at_bat_no,
    Inning, PAofInning,
    strftime(game_date, '%Y-%m-%d') || '_' || coalesce(Batter, 'NA') || '_'
        || coalesce(CAST(Inning AS VARCHAR), 'NA') || '_' || coalesce(CAST(PAofInning AS VARCHAR), 'NA') AS at_bat_id,
    'At Bat #' || CAST(row_number() OVER (PARTITION BY Batter, game_date ORDER BY Inning NULLS LAST, PAofInning NULLS LAST) AS VARCHAR) AS label
FROM pas
