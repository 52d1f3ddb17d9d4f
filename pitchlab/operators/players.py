"""Which spellings of a hitter's name belong to one player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

C = F.col


def name_words(name: Column) -> Column:
    """The words of a name in lower case and sorted; white space and commas separate them."""
    return F.sort_array(F.array_remove(F.split(F.lower(name), r"[\s\p{Z},]+"), ""))


def player_directory(pitches: DataFrame) -> DataFrame:
    """Every spelling of a team's hitters with the player's most used one and both pitch counts.

    Spellings with the same words are one player. Pitches are counted per spelling first, so
    the windows see a few rows per player however often a hitter bats.
    """
    spellings = pitches.filter(C("Batter").isNotNull()).groupBy("BatterTeam", "Batter").agg(F.count(F.lit(1)).alias("pitches"))
    player = Window.partitionBy("BatterTeam", "_words")
    most_used = player.orderBy(F.desc("pitches"), "Batter")
    return spellings.withColumn("_words", name_words(C("Batter"))).select(
        "BatterTeam",
        "Batter",
        F.first("Batter").over(most_used).alias("player_name"),
        "pitches",
        F.sum("pitches").over(player).alias("player_pitches"),
    )
