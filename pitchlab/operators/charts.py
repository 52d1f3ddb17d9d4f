"""Chart point sets: contact points, pitch locations and spray coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.operators.filters import within
from pitchlab.operators.profiles import contact_frame
from pitchlab.schema import BIPR

C = F.col

# Catcher's-view viewports for pitch locations: a whole slice, and a single at-bat.
SLICE_VIEW = ((-2.75, 2.75), (0.0, 5.0))
AT_BAT_VIEW = ((-3.0, 3.0), (0.0, 5.0))


def contact_points(roster: DataFrame) -> DataFrame:
    """Contact points seen from above, inside the viewport, with depth band and foul mark."""
    return contact_frame(roster).select(
        "PitchUID", "Batter", "at_bat_id", "across", "depth", "band", "TaggedPitchType", "foul_label"
    )


def with_plate_view(df: DataFrame) -> DataFrame:
    """Catcher's view of the plate: the side is mirrored (u = -PlateLocSide, v = height)."""
    return df.withColumn("u", -C("PlateLocSide")).withColumn("v", C("PlateLocHeight"))


def pitch_locations(roster: DataFrame, view=SLICE_VIEW) -> DataFrame:
    """Mirrored pitch locations inside the viewport, with the (unmirrored) attack zone."""
    df = within(with_plate_view(roster), "u", "v", *view)
    return df.select("PitchUID", "Batter", "at_bat_id", "u", "v", "TaggedPitchType", "PitchCall", "PitchofPA", "attack_zone")


def with_spray_coords(df: DataFrame) -> DataFrame:
    """Field coordinates from distance and bearing (a negative bearing is turned by 360)."""
    b = F.radians(F.when(C("Bearing") < 0, C("Bearing") + 360).otherwise(C("Bearing")))
    return df.withColumn("x", C("Distance") * F.sin(b)).withColumn("z", C("Distance") * F.cos(b))


def spray_points(roster: DataFrame) -> DataFrame:
    """Measured batted balls (fouls included) with field coordinates and an in-play flag."""
    df = with_spray_coords(roster.filter(C("Distance").isNotNull() & C("Bearing").isNotNull()))
    in_play = F.coalesce(C("PlayResult").isin(*BIPR), F.lit(False))
    return df.select("PitchUID", "Batter", "at_bat_id", "x", "z", "PlayResult", in_play.alias("in_play"))
