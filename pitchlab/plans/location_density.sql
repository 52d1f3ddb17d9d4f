, pts AS (
    SELECT row_number() OVER () AS pid, Batter, -PlateLocSide AS u, PlateLocHeight AS v FROM roster
    WHERE PlateLocSide IS NOT NULL AND PlateLocHeight IS NOT NULL
      AND -PlateLocSide BETWEEN -3 AND 3 AND PlateLocHeight BETWEEN 0 AND 5
), n AS (
    SELECT Batter, count(*) AS n FROM pts GROUP BY Batter
), axis AS (
    SELECT CAST(range AS INTEGER) AS k FROM range(100)
), ku AS (
    SELECT p.pid, p.Batter, a.k AS i,
        exp(-0.5 * power(((-3 + 6.0 * a.k / 99) - p.u) / 0.2, 2)) / sqrt(2 * pi()) AS phu
    FROM pts p CROSS JOIN axis a
), kv AS (
    SELECT p.pid, a.k AS j,
        exp(-0.5 * power(((5.0 * a.k / 99) - p.v) / 0.2, 2)) / sqrt(2 * pi()) AS phv
    FROM pts p CROSS JOIN axis a
), g AS (
    SELECT ku.Batter, ku.i, kv.j, sum(ku.phu * kv.phv) AS s
    FROM ku JOIN kv ON ku.pid = kv.pid
    GROUP BY ku.Batter, ku.i, kv.j
)
SELECT g.Batter, g.i, g.j, -3 + 6.0 * g.i / 99 AS gu, 5.0 * g.j / 99 AS gv, g.s / (n.n * 0.04) AS density
FROM g JOIN n ON n.Batter IS NOT DISTINCT FROM g.Batter
