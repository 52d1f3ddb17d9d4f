, spelled AS (
    SELECT BatterTeam, Batter, count(*) AS pitches,
        list_sort(list_filter(string_split_regex(lower(Batter), '[\s\p{Z},]+'), lambda x: x <> '')) AS words
    FROM current_pitches WHERE Batter IS NOT NULL GROUP BY BatterTeam, Batter
)
SELECT BatterTeam, Batter,
    first_value(Batter) OVER (PARTITION BY BatterTeam, words ORDER BY pitches DESC, Batter) AS player_name, pitches,
    CAST(sum(pitches) OVER (PARTITION BY BatterTeam, words) AS BIGINT) AS player_pitches
FROM spelled
