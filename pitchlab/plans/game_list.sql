SELECT DISTINCT r.Batter, r.game_date, r.PitcherTeam,
    strftime(r.game_date, '%Y-%m-%d') || ' - ' || coalesce(t.team_name, 'NA') AS label
FROM roster r LEFT JOIN team_codes t ON t.team_code = r.PitcherTeam
