"""Location density jobs for the reported team's hitters."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import density
from pitchlab.operators.filters import PitchFilter, selected
from pitchlab.plans.base import roster_pitches


def location_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 100 x 100 kernel density of each reported hitter's pitch locations."""
    return density.location_density(roster_pitches(spark, data_dir))


def approx_location_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned-approximation density grids for every reported hitter, trading exactness for speed."""
    return density.approx_location_density(roster_pitches(spark, data_dir))


def page_selections(pitches: DataFrame) -> dict[str, PitchFilter]:
    """The per-hitter page's preset, its swings and misses, and the preset in the latest season of the pitches."""
    page = PitchFilter.dashboard()
    latest = pitches.agg(F.max("game_date")).first()[0]
    season = ("0001-01-01", "0001-01-01") if latest is None else (f"{latest.year}-01-01", f"{latest.year}-12-31")
    return {"page": page, "whiffs": replace(page, pitch_calls=("StrikeSwinging",)), "season": replace(page, dates=season)}


def density_selections(spark: SparkSession, data_dir: str, selections: dict[str, PitchFilter] | None = None) -> DataFrame:
    """Density grids of every reported hitter's pitches in each of several selections (see :func:`page_selections`).

    All selections share one pass over the pitches, whose locations are binned before they are smoothed.
    """
    pitches = roster_pitches(spark, data_dir)
    chosen = page_selections(pitches) if selections is None else selections
    return density.approx_location_density(selected(pitches, chosen), ["selection", "Batter"])
