, g AS (
    SELECT BatterTeam, Batter, GameID,
        CASE WHEN count(DISTINCT game_date) = 1 AND count(game_date) = count(*) THEN min(game_date) END AS game_date,
        CASE WHEN count(DISTINCT PitcherTeam) = 1 AND count(PitcherTeam) = count(*) THEN min(PitcherTeam) END AS PitcherTeam,
        count(*) AS pitches,
        count(*) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice')) AS bipr,
        count(*) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Error', 'FieldersChoice')) AS bipr_nosac,
        count(*) FILTER (WHERE PlayResult = 'Single') AS b1,
        count(*) FILTER (WHERE PlayResult = 'Double') AS b2,
        count(*) FILTER (WHERE PlayResult = 'Triple') AS b3,
        count(*) FILTER (WHERE PlayResult = 'HomeRun') AS hr,
        count(*) FILTER (WHERE KorBB = 'Strikeout') AS k,
        count(*) FILTER (WHERE KorBB = 'Walk') AS bb,
        count(*) FILTER (WHERE PitchCall = 'HitByPitch') AS hbp,
        avg(ExitSpeed) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice')) AS avg_ev,
        max(ExitSpeed) FILTER (WHERE PlayResult IN ('Single', 'Double', 'Triple', 'HomeRun', 'Out', 'Sacrifice', 'Error', 'FieldersChoice')) AS max_ev
    FROM enriched GROUP BY BatterTeam, Batter, GameID
)
, logs AS (
    SELECT BatterTeam, Batter, GameID, game_date, bipr + k + bb + hbp AS pa, b1 + b2 + b3 + hr AS h, b1, b2, b3, hr, k, bb, hbp
    FROM g WHERE game_date IS NOT NULL
)
SELECT BatterTeam, Batter, GameID, game_date, count(*) OVER w AS games, CAST(sum(pa) OVER w AS BIGINT) AS pa,
    sum(h + bb + hbp) OVER w / nullif(sum(pa) OVER w, 0) AS obp,
    sum(0.7 * (bb + hbp) + 0.9 * b1 + 1.25 * b2 + 1.6 * b3 + 2 * hr) OVER w / nullif(sum(pa) OVER w, 0) AS woba,
    100 * sum(k) OVER w / nullif(sum(pa) OVER w, 0) AS k_pct
FROM logs
WINDOW w AS (PARTITION BY BatterTeam, Batter ORDER BY game_date, GameID ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
