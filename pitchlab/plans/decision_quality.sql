SELECT BatterTeam, Batter, attack_zone,
    count(*) AS pitches,
    count(*) FILTER (WHERE Balls IS NOT NULL AND Strikes IS NOT NULL AND Outs IS NOT NULL
                     AND PlateLocHeight IS NOT NULL AND PlateLocSide IS NOT NULL) AS scored,
    count(*) FILTER (WHERE good_decision) AS good,
    100.0 * count(*) FILTER (WHERE good_decision) / count(*) AS good_pct,
    avg(dv) AS mean_dv
FROM enriched
GROUP BY BatterTeam, Batter, attack_zone
