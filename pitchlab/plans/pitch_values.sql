, appearances AS (
    SELECT GameID, Inning, PAofInning, Batter,
        sum(CASE WHEN KorBB = 'Walk' THEN 0.7 ELSE 0 END + CASE WHEN PitchCall = 'HitByPitch' THEN 0.7 ELSE 0 END
            + CASE PlayResult WHEN 'Single' THEN 0.9 WHEN 'Double' THEN 1.25 WHEN 'Triple' THEN 1.6 WHEN 'HomeRun' THEN 2 ELSE 0 END)::DOUBLE AS w
    FROM dated GROUP BY ALL HAVING count(PitchofPA) = count(DISTINCT PitchofPA)
), kept AS (
    SELECT d.*, a.w FROM dated d JOIN appearances a
        ON d.GameID = a.GameID AND d.Inning IS NOT DISTINCT FROM a.Inning
        AND d.PAofInning IS NOT DISTINCT FROM a.PAofInning AND d.Batter IS NOT DISTINCT FROM a.Batter
    WHERE PitchofPA IS NOT NULL AND Balls IS NOT NULL AND Strikes IS NOT NULL
), valued AS (
    SELECT *, avg(w) OVER (PARTITION BY Balls, Strikes) AS count_value FROM kept
)
SELECT PitchUID, count_value,
    coalesce(lead(count_value) OVER (PARTITION BY GameID, Inning, PAofInning, Batter ORDER BY PitchofPA), w) - count_value AS pitch_value
FROM valued
