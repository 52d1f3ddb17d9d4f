"""Per-hitter profiles and per-game lines built from the enriched pitches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions import labels, metrics as M, zones
from pitchlab.operators.filters import within
from pitchlab.operators.scoring import feature_columns, features_complete
from pitchlab.schema import BIPR, BIPR_NO_SAC, FOUL, SW5

C = F.col


def sole_value(col: str) -> Column:
    """The group's value when all its rows hold the same one (NULL being a value), else NULL."""
    return F.when((F.count(col) == F.count(F.lit(1))) & (F.min(col) == F.max(col)), F.min(col))


def pulled() -> Column:
    """Pulled: a right-handed batter hitting to the left of centre or a left-handed one to the right."""
    return ((C("BatterSide") == "Right") & (C("Direction") < 0)) | ((C("BatterSide") == "Left") & (C("Direction") > 0))


def batted_ball_profile(enriched: DataFrame, by: list[str] = ("BatterTeam", "Batter")) -> DataFrame:
    """Pull %, pulled launch angle, fly-ball distance and line-drive-plus-fly-ball % per hitter."""
    bipr = C("PlayResult").isin(*BIPR)
    is_pulled, is_bip = pulled().cast("int"), (C("PitchCall") == "InPlay").cast("int")
    g = enriched.groupBy(*by).agg(
        F.count_if(bipr).alias("n_bipr"),
        F.count_if((is_pulled == 1) & (is_bip == 1)).alias("n_pulled_bip"),
        F.avg(F.when((is_pulled == 1) & C("PlayResult").isin(*BIPR_NO_SAC), C("Angle"))).alias("pull_la"),
        F.avg(F.when(C("TaggedHitType") == "FlyBall", C("Distance"))).alias("fb_distance"),
        F.count_if(C("TaggedHitType").isin("LineDrive", "FlyBall")).alias("n_fb_ld"),
    )
    return g.select(
        *by,
        F.coalesce(M.pct(C("n_pulled_bip"), C("n_bipr")), F.lit(0.0)).alias("pull_pct"),
        "pull_la",
        "fb_distance",
        M.pct(C("n_fb_ld"), C("n_bipr")).alias("fb_ld_pct"),
    )


def game_logs(enriched: DataFrame) -> DataFrame:
    """Per-game batting line of every hitter, games told apart by GameID."""
    bipr = C("PlayResult").isin(*BIPR)
    g = enriched.groupBy("BatterTeam", "Batter", "GameID").agg(
        sole_value("game_date").alias("game_date"),
        sole_value("PitcherTeam").alias("PitcherTeam"),
        F.count(F.lit(1)).alias("pitches"),
        F.count_if(bipr).alias("n_bipr"),
        F.count_if(C("PlayResult").isin(*BIPR_NO_SAC)).alias("n_bipr_nosac"),
        F.count_if(C("PlayResult") == "Single").alias("b1"),
        F.count_if(C("PlayResult") == "Double").alias("b2"),
        F.count_if(C("PlayResult") == "Triple").alias("b3"),
        F.count_if(C("PlayResult") == "HomeRun").alias("hr"),
        F.count_if(C("KorBB") == "Strikeout").alias("k"),
        F.count_if(C("KorBB") == "Walk").alias("bb"),
        F.count_if(C("PitchCall") == "HitByPitch").alias("hbp"),
        F.avg(F.when(bipr, C("ExitSpeed"))).alias("avg_ev"),
        F.max(F.when(bipr, C("ExitSpeed"))).alias("max_ev"),
    )
    return g.select(
        "BatterTeam", "Batter", "GameID", "game_date", "PitcherTeam", "pitches",
        (C("n_bipr") + C("k") + C("bb") + C("hbp")).alias("pa"),
        (C("n_bipr_nosac") + C("k")).alias("ab"),
        (C("b1") + C("b2") + C("b3") + C("hr")).alias("h"),
        "b1", "b2", "b3", "hr", "k", "bb", "hbp", "avg_ev", "max_ev",
    )


def decision_quality(enriched: DataFrame, by: list[str] = ("BatterTeam", "Batter")) -> DataFrame:
    """Share of good decisions and mean decision value per hitter and attack zone."""
    complete = features_complete(feature_columns())
    g = enriched.groupBy(*by, "attack_zone").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.count_if(complete).alias("scored"),
        F.count_if(C("good_decision")).alias("good"),
        F.sum(F.round(C("dv") * 1000).cast("long")).alias("dv_milli"),
    )
    return g.select(
        *by, "attack_zone", "pitches", "scored", "good",
        M.pct(C("good"), C("pitches")).alias("good_pct"),
        F.try_divide(C("dv_milli") / F.lit(1000.0), C("pitches")).alias("mean_dv"),
    )


CONTACT_VIEW = ((-2.0, 2.0), (-1.0, 3.0))


def contact_frame(enriched: DataFrame) -> DataFrame:
    """Contact points seen from above: across = ContactPositionZ, depth = ContactPositionX,
    inside the chart's viewport, with depth band and foul mark."""
    df = enriched.withColumn("across", C("ContactPositionZ")).withColumn("depth", C("ContactPositionX"))
    df = within(df, "across", "depth", *CONTACT_VIEW)
    return df.withColumn("band", zones.contact_band(C("depth"))).withColumn(
        "foul_label", F.when(C("PitchCall").isin(*FOUL), F.lit("F"))
    )


def contact_band_profile(enriched: DataFrame) -> DataFrame:
    """Contacts per hitter, pitch type and depth band, with fouls, balls in play and mean exit speed."""
    return (
        contact_frame(enriched)
        .groupBy("BatterTeam", "Batter", "TaggedPitchType", "band")
        .agg(
            F.count(F.lit(1)).alias("contacts"),
            F.count_if(C("PitchCall").isin(*FOUL)).alias("fouls"),
            F.count_if(C("PitchCall") == "InPlay").alias("in_play"),
            F.avg("ExitSpeed").alias("avg_ev"),
        )
    )


def zone_pitch_type_matrix(enriched: DataFrame) -> DataFrame:
    """Pitches, swings and whiffs per hitter, attack zone and pitch type."""
    g = enriched.groupBy("BatterTeam", "Batter", "attack_zone", "TaggedPitchType").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.count_if(C("PitchCall").isin(*SW5)).alias("swings"),
        F.count_if(C("PitchCall") == "StrikeSwinging").alias("whiffs"),
    )
    return g.select(
        "BatterTeam", "Batter", "attack_zone", "TaggedPitchType", "pitches", "swings", "whiffs",
        M.pct(C("swings"), C("pitches")).alias("swing_pct"),
        M.pct(C("whiffs"), C("swings")).alias("whiff_pct"),
    )


def plate_appearances(enriched: DataFrame) -> DataFrame:
    """One row per plate appearance (GameID, Inning, PAofInning, Batter) with its final pitch.

    Two aggregations over one shuffle: the pitches are clustered by plate appearance
    once, then counted per pitch number (so a repeated final pitch number is seen as a
    tie) and per plate appearance (taking the highest pitch number) inside each
    partition. A plate appearance is a handful of pitches, so clustering by it is even.
    """
    key = ["GameID", "Inning", "PAofInning", "Batter"]
    last = F.struct(
        labels.count_label(C("Balls"), C("Strikes")).alias("final_count"),
        labels.result_label(C("PitchCall"), C("PlayResult"), C("TaggedHitType"), C("KorBB")).alias("outcome"),
        C("Pitcher").alias("pitcher"),
    )
    per_number = enriched.repartition(*key).groupBy(*key, "PitchofPA").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(last).alias("last"),
        F.max("at_bat_id").alias("at_bat_id"),
    )
    per_pa = per_number.groupBy(*key).agg(
        F.sum("rows").alias("pitches"),
        F.max("PitchofPA").alias("last_pitch"),
        F.max_by(F.struct(C("rows"), C("last")), C("PitchofPA")).alias("_final"),
        F.max("at_bat_id").alias("at_bat_id"),
    )
    unique_final = C("_final.rows") == 1
    return per_pa.select(
        *key,
        "at_bat_id",
        F.when(unique_final, C("_final.last.pitcher")).alias("pitcher"),
        "pitches",
        "last_pitch",
        F.when(unique_final, C("_final.last.final_count")).alias("final_count"),
        F.when(unique_final, C("_final.last.outcome")).alias("outcome"),
    )


def pitch_mix_faced(enriched: DataFrame) -> DataFrame:
    """Share of each pitch type a hitter faced, per pitcher hand, with mean release speed."""
    hand = ["BatterTeam", "Batter", "PitcherThrows"]
    g = enriched.groupBy(*hand, "TaggedPitchType").agg(
        F.count(F.lit(1)).alias("pitches"), F.avg("RelSpeed").alias("avg_speed")
    )
    # The window runs over the aggregated rows: at most one row per pitch type per group.
    per_hand = F.sum("pitches").over(Window.partitionBy(*hand))
    return g.select(*hand, "TaggedPitchType", "pitches", M.pct(C("pitches"), per_hand).alias("share_pct"), "avg_speed")


def rolling_form(games: DataFrame, window: int = 10) -> DataFrame:
    """On-base rate, wOBA and strikeout rate over each hitter's latest ``window`` games, from summed counts.

    Games without a date are left out. A hitter has a few hundred games, so one hitter's rows
    stay small, however many pitches they saw.
    """
    latest = Window.partitionBy("BatterTeam", "Batter").orderBy("game_date", "GameID").rowsBetween(1 - window, 0)
    counts = ("pa", "h", "b1", "b2", "b3", "hr", "k", "bb", "hbp")
    total = {name: F.sum(name).over(latest) for name in counts}
    summed = games.where("game_date is not null").select(
        "BatterTeam", "Batter", "GameID", "game_date", F.count("*").over(latest).alias("games"), *(c.alias(n) for n, c in total.items())
    )
    c, pa = F.col, F.when(F.col("pa") > 0, F.col("pa"))
    woba = 0.7 * (c("bb") + c("hbp")) + 0.9 * c("b1") + 1.25 * c("b2") + 1.6 * c("b3") + 2 * c("hr")
    return summed.select(
        "BatterTeam",
        "Batter",
        "GameID",
        "game_date",
        "games",
        "pa",
        ((c("h") + c("bb") + c("hbp")) / pa).alias("obp"),
        (woba / pa).alias("woba"),
        (100 * c("k") / pa).alias("k_pct"),
    )
