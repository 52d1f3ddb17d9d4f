"""The value of a pitch: how it changed what its plate appearance was expected to bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.operators.dimension import sized_for_broadcast

C = F.col
APPEARANCE = ["GameID", "Inning", "PAofInning", "Batter"]
#: Weights of the results, as in wOBA.
HIT_WEIGHTS = {"Single": 0.9, "Double": 1.25, "Triple": 1.6, "HomeRun": 2.0}
ON_BASE_WEIGHT = 0.7


def result_weight() -> Column:
    """What a pitch's own result adds to its plate appearance."""
    hit = F.lit(0.0)
    for result, weight in HIT_WEIGHTS.items():
        hit = F.when(C("PlayResult") == result, F.lit(weight)).otherwise(hit)
    walk = F.when(C("KorBB") == "Walk", F.lit(ON_BASE_WEIGHT)).otherwise(F.lit(0.0))
    return hit + walk + F.when(C("PitchCall") == "HitByPitch", F.lit(ON_BASE_WEIGHT)).otherwise(F.lit(0.0))


def pitch_values(pitches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``count_value`` and ``pitch_value`` of every pitch with a known count and pitch number, and the columns in ``keep``.

    A count is worth the mean result of the appearances that reach it; a pitch is worth the
    next pitch's count, or at the end the result, less its own count. Appearances in which a
    pitch number repeats are left out. The windows share one shuffle by plate appearance.
    """
    appearance = Window.partitionBy(*APPEARANCE)
    in_order = appearance.orderBy("PitchofPA")
    repeats = F.coalesce((C("PitchofPA") == F.lag("PitchofPA").over(in_order)).cast("int"), F.lit(0))
    valued = (
        pitches.select(*dict.fromkeys(["PitchUID", *APPEARANCE, "PitchofPA", "Balls", "Strikes", *keep]), result_weight().alias("_weight"))
        .withColumn("_repeats", repeats)
        .withColumn("_result", F.sum("_weight").over(appearance))
        .withColumn("_repeats", F.max("_repeats").over(appearance))
        .filter("_repeats = 0")
        .dropna(subset=["PitchofPA", "Balls", "Strikes"])
    )
    counts = valued.groupBy("Balls", "Strikes").agg(F.avg("_result").alias("count_value"))
    joined = valued.join(sized_for_broadcast(counts), ["Balls", "Strikes"])
    following = F.coalesce(F.lead("count_value").over(in_order), C("_result"))
    return joined.select("PitchUID", "count_value", (following - C("count_value")).alias("pitch_value"), *keep)
