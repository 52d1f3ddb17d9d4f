, days AS (
    SELECT Batter, game_date, count(DISTINCT coalesce(PitcherTeam, chr(1))) AS n_teams,
        max(PitcherTeam) AS team
    FROM roster GROUP BY Batter, game_date
), abs_ AS (
    SELECT Batter, game_date, at_bat_id,
        count(DISTINCT coalesce(Pitcher, chr(1)) || chr(2) || coalesce(PitcherThrows, chr(1))) AS n_pitchers,
        max(Pitcher) AS pitcher, max(PitcherThrows) AS throws,
        count(DISTINCT coalesce(CAST(Inning AS VARCHAR), chr(1))) AS n_innings, max(Inning) AS inning
    FROM roster GROUP BY Batter, game_date, at_bat_id
)
SELECT a.Batter, a.game_date, a.at_bat_id,
    CASE WHEN d.n_teams = 1 THEN 'Opponent: ' || coalesce(t.team_name, 'NA') ELSE 'Pitcher Team: Not Available' END AS opponent,
    CASE WHEN a.n_pitchers = 1 THEN
        (CASE WHEN a.throws IS NULL THEN 'NA' WHEN a.throws = 'Right' THEN 'RHP' ELSE 'LHP' END) || ' ' || coalesce(a.pitcher, 'NA')
        ELSE 'Pitcher: Not Available' END AS pitcher,
    CASE WHEN a.n_innings = 1 THEN 'Inning: ' || coalesce(CAST(a.inning AS VARCHAR), 'NA') ELSE 'Inning: Not Available' END AS inning
FROM abs_ a
JOIN days d ON d.Batter IS NOT DISTINCT FROM a.Batter AND d.game_date = a.game_date
LEFT JOIN team_codes t ON t.team_code = d.team
